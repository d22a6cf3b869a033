"""Default keyword and location lookups, used when a data folder lacks ``specialty_rules`` or ``location_names``."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce

from joblens.functions.names import normalize_location
from joblens.places import english_names
from joblens.schemas import TABLES

# Lowercase English and Russian job title keywords for each specialty, ordered from the most specific specialty to
# the most generic. A leading or trailing space in a keyword marks a word boundary.
SPECIALTY_KEYWORDS = {
    "Full Stack": ("full stack", "full-stack", "fullstack", "фулстек", "фуллстек"),
    "Data Science / ML": (
        "data scien",
        "machine learning",
        "computer vision",
        " ml ",
        " ml-",
        " nlp ",
        "машинн",
    ),
    "Data Engineer": (
        "data engineer",
        " etl",
        " dwh",
        "airflow",
        "инженер данных",
        "дата-инженер",
        "хранилищ",
    ),
    "Data Analyst / BI": (
        "data analy",
        "product analyst",
        " bi ",
        " bi-",
        "tableau",
        "аналитик данных",
        "reporting",
    ),
    "Database / DBA": (
        " dba ",
        "database",
        "баз данных",
        "базам данных",
        " бд ",
        "субд",
    ),
    "Security": (
        "security",
        "pentest",
        "appsec",
        "threat",
        "информационной безопасности",
        "защите информ",
        "пентест",
    ),
    "DevOps / SRE": (
        "devops",
        " sre ",
        "site reliability",
        "kubernetes",
        "docker",
        "terraform",
        "ci cd",
        "девопс",
    ),
    "Network": (
        " network ",
        "routing",
        "cisco",
        "сетевой",
        "инженер связи",
        "передачи данных",
        " лвс",
    ),
    "SysAdmin": (
        "sysadmin",
        "system admin",
        "server admin",
        "системный администратор",
        "сисадмин",
        "рабочих станц",
    ),
    "IT Support": (
        "helpdesk",
        "service desk",
        "support engineer",
        "user support",
        "техподдерж",
        " поддержки",
    ),
    "QA / Testing": (
        " qa ",
        " qa-",
        "tester",
        "test automation",
        "quality assurance",
        "тестиров",
    ),
    "Embedded / IoT": (
        "embedded",
        "firmware",
        " iot ",
        "микроконтроллер",
        "встраиваем",
    ),
    "Game Development": (
        "gamedev",
        " game ",
        " unity",
        "unreal",
        "level design",
        "разработчик игр",
        "геймдизайн",
    ),
    "Blockchain / Web3": (
        "blockchain",
        "web3",
        "solidity",
        "smart contract",
        "блокчейн",
        "смарт-контракт",
    ),
    "ERP / 1C / SAP": (" erp", " 1c", " 1с", " sap ", "abap"),
    "Mobile": ("mobile", "android", " ios", "flutter", " мобильн"),
    "Backend": (
        "backend",
        "back-end",
        "server-side",
        "django",
        "golang",
        "бэкенд",
        "бекенд",
    ),
    "UX / UI": (
        " ux",
        " ui ",
        "design system",
        "product design",
        "usability",
        "figma",
        "интерфейсов",
        "веб-дизайн",
    ),
    "Frontend": (
        "frontend",
        "front-end",
        " react",
        "angular",
        " vue",
        "фронтенд",
        "верстальщик",
    ),
    "Technical Writer": (
        "technical writer",
        "documentation engineer",
        "технический писатель",
        "техписател",
    ),
    "Product": (
        "product manager",
        "product owner",
        "продакт",
        "владелец продукта",
        "менеджер продукта",
    ),
    "Project Manager": (
        "project manager",
        "delivery manager",
        "scrum master",
        "руководитель проект",
        "менеджер проек",
    ),
    "Business Analyst": (
        "business analyst",
        "system analyst",
        "бизнес-аналитик",
        "системный аналитик",
        "bpmn",
    ),
    "Architect / Tech Lead": (
        "architect",
        "tech lead",
        "team lead",
        "архитектор",
        "тимлид",
        "техлид",
    ),
    "IT Management": (
        " cto ",
        " cio ",
        "engineering manager",
        "head of it",
        "ит-директор",
        "технический директор",
    ),
    "Marketing / Growth (tech)": (
        " seo",
        "growth hack",
        "digital marketing",
        "интернет-маркетолог",
        "таргетолог",
    ),
    "IT / Digital (general)": (
        " it ",
        " it-",
        " ит ",
        " ит-",
        "информационных технологий",
        "информационных систем",
    ),
    "Software Engineer": (
        "software",
        "developer",
        "programmer",
        "разработчик",
        "программист",
    ),
}
_GENERIC_SPECIALTIES = ("IT / Digital (general)", "Software Engineer")

# Tools and languages that indicate a specialty. They match as whole words, and only if no specific job title matches.
TOOL_KEYWORDS = {
    "Data Science / ML": "pytorch tensorflow keras scikit-learn catboost xgboost opencv",
    "Data Engineer": "spark pyspark hadoop hive flink dbt nifi greenplum",
    "Data Analyst / BI": "powerbi looker qlik superset metabase datalens",
    "Security": "siem owasp metasploit dlp",
    "DevOps / SRE": "ansible helm jenkins k8s openshift argocd",
    "Network": "bgp ospf mpls juniper mikrotik",
    "SysAdmin": "vmware zabbix proxmox hyper-v",
    "QA / Testing": "selenium cypress playwright appium jmeter testrail",
    "Embedded / IoT": "stm32 fpga verilog rtos freertos",
    "Game Development": "godot cocos2d",
    "Mobile": "swift swiftui objective-c dart xamarin",
    "Backend": "spring laravel symfony rails flask fastapi node.js nestjs asp.net php",
    "Frontend": "javascript typescript svelte webpack css html",
    "Database / DBA": "postgresql mysql oracle mongodb clickhouse",
    "Software Engineer": "python java kotlin scala c++ c# .net rust ruby perl delphi erlang elixir haskell",
}
# Match a tool as a standalone word or as the prefix of a compound such as "python-разработчик".
_TOOL_PATTERN_TEMPLATES = (" {} ", " {}-")

# Subject areas for each specialty. English subjects match when followed by one of `_ROLES`, as in "release engineer".
# Russian subjects are stems that match the start of a word in any grammatical case, as in "инженер по развёртыванию".
SUBJECT_KEYWORDS = {
    "Data Science / ML": "ai, llm, deep learning, model, speech, applied, нейросет, обучению модел, компьютерного зрен",
    "Data Engineer": "big data, data platform, data warehouse, data pipeline, ingestion, больших данных, витрин данных",
    "Data Analyst / BI": "analytics, insights, dashboard, business intelligence, продуктовый аналитик, по отчёт",
    "Security": "soc, incident, vulnerability, malware, identity, кибербезопасн, уязвимост, угроз, криптограф",
    "DevOps / SRE": "platform, infrastructure, cloud, release, build, deploy, deployment, развёртыван, релиз-инженер",
    "Network": "noc, wireless, voip, сетевого оборудован, маршрутизац, телекоммуникац",
    "SysAdmin": "linux, windows, workstation, virtualization, администратор сервер, виртуализац",
    "IT Support": "help desk, ticket desk, desktop support, technical support, заявкам пользовател, эникей",
    "QA / Testing": "test, testing, автотест, тест-кейс",
    "Embedded / IoT": "hardware, robotics, device driver, плис, схемотехн, асу тп",
    "Game Development": "gameplay, graphics, rendering, левел-дизайн, игровых механик, игрового движк",
    "Mobile": "tablet app, phone app, wearables",
    "Backend": "api, microservices, integration, серверной части, микросервис",
    "UX / UI": "interface, interaction, user experience, юзабилити, продуктовый дизайнер",
    "Frontend": "browser app, web app, markup, вёрстк, клиентской части",
    "Database / DBA": "replication, sql, репликац",
    "Technical Writer": "documentation, docs, manuals, технической документац",
    "Product": "product, продуктовый менеджер, руководитель продукт",
    "Project Manager": "project, program, delivery, agile, sprint, координатор проект, менеджер внедрен, скрам",
    "Business Analyst": "requirements, workflow, business process, бизнес-процесс, постановщик задач",
    "Architect / Tech Lead": "chapter, руководитель группы разработк, руководитель команды разработк",
    "IT Management": "руководитель ит, начальник отдела автоматизац, директор по цифров",
    "Marketing / Growth (tech)": "growth, search traffic, ppc, crm, технический маркетолог, контекстной реклам",
    "IT / Digital (general)": "digital, digital services, computer, информатизац, цифровизац, эвм",
}
_ROLES = """administrator analyst author coach coordinator designer developer engineer facilitator lead manager officer
    operator responder scientist specialist strategist technician""".split()


def build_keyword_rules() -> list[dict]:
    """Build keyword rules in priority order: specific job titles, subject areas, tools, then generic job titles."""
    specific = [
        (label, keywords)
        for label, keywords in SPECIALTY_KEYWORDS.items()
        if label not in _GENERIC_SPECIALTIES
    ]
    subjects = [
        (label, _generate_job_titles(SUBJECT_KEYWORDS[label].split(", ")))
        for label in SUBJECT_KEYWORDS
    ]
    tools = [
        (
            label,
            [
                template.format(tool)
                for tool in TOOL_KEYWORDS[label].split()
                for template in _TOOL_PATTERN_TEMPLATES
            ],
        )
        for label in TOOL_KEYWORDS
    ]
    generic = [(label, SPECIALTY_KEYWORDS[label]) for label in _GENERIC_SPECIALTIES]
    return [
        {"priority": priority, "label": label, "pattern": pattern}
        for priority, (label, patterns) in enumerate(
            [*specific, *subjects, *tools, *generic], 1
        )
        for pattern in patterns
    ]


def _generate_job_titles(subjects: list[str]) -> list[str]:
    """Generate job title patterns from ``subjects``, excluding those already matched by a specific specialty keyword."""
    english = [
        f" {subject} {role}"
        for subject in subjects
        if subject.isascii()
        for role in _ROLES
    ]
    russian = [
        f" {stem}".replace("ё", letter)
        for stem in subjects
        if not stem.isascii()
        for letter in "ёе"
    ]
    specific_keywords = [
        keyword
        for label, keywords in SPECIALTY_KEYWORDS.items()
        if label not in _GENERIC_SPECIALTIES
        for keyword in keywords
    ]
    return [
        title
        for title in dict.fromkeys(english + russian)
        if not any(keyword in title for keyword in specific_keywords)
    ]


def specialty_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(build_keyword_rules()), TABLES["specialty_rules"]
    )


def with_english_location(df: DataFrame) -> DataFrame:
    """Add ``loc_en``, the built-in English name for ``location``, falling back to rule-based normalization."""
    translations = english_names()
    lookup_df = df.sparkSession.createDataFrame(
        pa.table(
            {"location": list(translations), "loc_en": list(translations.values())}
        )
    )
    joined_df = df.join(broadcast(lookup_df), "location", "left")
    return joined_df.withColumn(
        "loc_en", coalesce("loc_en", normalize_location("location"))
    )
