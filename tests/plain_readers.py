"""Unoptimized single-process reference readers for every source, used to validate the Spark jobs."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from html.parser import HTMLParser
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from joblens.schemas import LISTING_COLUMNS
from joblens.sources.csv_text import RECORD_COLUMNS
from tests.support import INPUT_SCHEMAS, run_reference_sql, records, read_stored_table

NOT_SPECIFIED = "Not specified"


def match_label(rules: list[dict], *parts: str | None) -> str:
    text = (
        " ".join(part or "" for part in parts)
        .lower()
        .translate(str.maketrans("\u2011–—,;/|", "---    "))
    )
    padded = f" {' '.join(text.split())} "
    matches = [
        (rule["priority"], rule["label"]) for rule in rules if rule["pattern"] in padded
    ]
    return min(matches)[1] if matches and len(padded) > 3 else "Other"


def number(value) -> float | None:
    try:
        return (
            float(value)
            if not isinstance(value, bool) and math.isfinite(float(value))
            else None
        )
    except (TypeError, ValueError):
        return None


def parse_int(value) -> int | None:
    return None if number(value) is None else int(number(value))


class HtmlTree(HTMLParser):
    """Parse HTML into nested ``{"tag", "attrs", "children", "ancestors"}`` nodes, with text as string children."""

    def __init__(self, body: str):
        super().__init__()
        self.root = {"tag": "", "attrs": {}, "children": []}
        self.path = [self.root]
        self.feed(body)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = {
            "tag": tag,
            "attrs": dict(attrs),
            "children": [],
            "ancestors": self.path[::-1],
        }
        self.path[-1]["children"].append(node)
        if tag not in ("img", "meta", "br", "link", "input", "hr"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node["tag"] == tag]
        self.path = self.path[: depths[-1]] if depths else self.path

    def handle_data(self, data):
        if self.path[-1]["tag"] not in ("script", "style"):
            self.path[-1]["children"].append(data)


def iter_descendants(node):
    for child in node["children"]:
        yield child
        if isinstance(child, dict):
            yield from iter_descendants(child)


def select(node, selector: str) -> list[dict]:
    """Return descendants matching a selector such as ``div.title a`` or, by itemprop, ``span[baseSalary]``."""
    step, _, rest = selector.partition(" ")
    tag, css_class, itemprop = re.fullmatch(r"(\w*)(?:\.(.+)|\[(.+)])?", step).groups()
    matches = [
        child
        for child in iter_descendants(node)
        if isinstance(child, dict)
        and tag in ("", child["tag"])
        and css_class in (None, *(child["attrs"].get("class") or "").split())
        and itemprop in (None, child["attrs"].get("itemprop"))
    ]
    return (
        [inner for outer in matches for inner in select(outer, rest)]
        if rest
        else matches
    )


def texts(node) -> list[str]:
    return [child for child in iter_descendants(node) if isinstance(child, str)]


def text(node) -> str:
    return "".join(texts(node)).strip()


def read_feed(body: str):
    try:
        items = minidom.parseString(body).getElementsByTagName("item")
    except ExpatError:
        return
    for item in items:
        title, link = (
            "".join(
                child.data
                for element in item.getElementsByTagName(name)[:1]
                for child in element.childNodes
            )
            for name in ("title", "link")
        )
        company, title = title.split(":", 1) if ":" in title else (NOT_SPECIFIED, title)
        yield dict(
            link=link.strip(),
            company=company.strip(),
            title=title.strip(),
            location="Remote",
            salary=NOT_SPECIFIED,
        )


def try_parse_json(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return None


def read_remote(body: str):
    jobs = try_parse_json(body)
    for job in jobs[1:] if isinstance(jobs, list) else []:
        if not isinstance(job, dict) or job.get("position", NOT_SPECIFIED) is None:
            yield None
            continue
        yield dict(
            link=job.get("url", ""),
            company=job.get("company", NOT_SPECIFIED),
            title=job.get("position", NOT_SPECIFIED),
            location=job.get("location", "Remote"),
            salary_min=parse_int(job.get("salary_min", 0)),
            salary_max=parse_int(job.get("salary_max", 0)),
            skills=", ".join(tag for tag in job.get("tags") or [] if tag is not None),
        )


def read_registry(body: str):
    for entry in (try_parse_json(body) or {}).get("results", {}).get("vacancies", []):
        job = entry.get("vacancy")
        if not isinstance(job, dict):
            yield None
            continue
        yield dict(
            link=job.get("vac_url", "No link"),
            title=job.get("job-name", NOT_SPECIFIED),
            company=(job.get("company") or {}).get("name", NOT_SPECIFIED),
            salary_min=parse_int(job.get("salary_min", 0)),
            salary_max=parse_int(job.get("salary_max", 0)),
            region=(job.get("region") or {}).get("name", NOT_SPECIFIED),
            skills_req=(job.get("requirement") or {}).get(
                "qualification", NOT_SPECIFIED
            ),
        )


def first_text(node, selector: str) -> str:
    return next(map(text, select(node, selector)), NOT_SPECIFIED)


def read_card(body: str):
    for card in select(HtmlTree(body).root, "div.vacancy-card"):
        href = next(
            (
                anchor["attrs"].get("href")
                for anchor in select(card, "div.vacancy-card__title a")
            ),
            None,
        )
        meta = select(card, "div.vacancy-card__meta span.preserve-line") or select(
            card, "div.vacancy-card__meta a"
        )
        yield dict(
            link="No link" if href is None else "https://card.example" + href,
            pub_date=next(
                (
                    time["attrs"].get("datetime")
                    for time in select(card, "time.basic-date")
                ),
                NOT_SPECIFIED,
            ),
            company=first_text(card, "div.vacancy-card__company-title a"),
            title=first_text(card, "div.vacancy-card__title a"),
            salary=first_text(card, "div.basic-salary"),
            skills=", ".join(
                filter(
                    None,
                    map(
                        text,
                        select(card, "div.vacancy-card__skills span.preserve-line"),
                    ),
                )
            ),
            meta_info=" | ".join(filter(None, map(text, meta))) or NOT_SPECIFIED,
        )


def read_anchor(body: str):
    for anchor in select(HtmlTree(body).root, "a"):
        ancestor_divs = [node for node in anchor["ancestors"] if node["tag"] == "div"]
        href, title = anchor["attrs"].get("href") or "", text(anchor)
        if not (ancestor_divs and title and "/vakansii/" in href):
            continue
        salaries, companies = [NOT_SPECIFIED], [NOT_SPECIFIED]
        for segment in (
            part.strip() for node in texts(ancestor_divs[0]) for part in node.split("|")
        ):
            if re.search("₽|от|до", segment, re.IGNORECASE):
                salaries.append(segment)
            elif len(segment) >= 4 and not any(
                segment in parsed_value for parsed_value in (title, salaries[-1])
            ):
                companies.append(segment)
        link = "https://www.anchor.example" + href
        yield dict(
            link=link,
            title=title,
            company=companies[-1],
            salary=salaries[-1],
            region="Russia",
        )


def read_detail(body: str, rules: list[dict]) -> dict | None:
    page = HtmlTree(body).root

    def get_stripped_text(node, separator=""):
        return separator.join(part.strip() for part in texts(node) if part.strip())

    def extract_field(selectors, default, separator=""):
        return next(
            (
                get_stripped_text(node, separator)
                for selector in selectors
                for node in select(page, selector)
            ),
            default,
        )

    def extract_salary_bound(itemprop):
        meta_tags = select(page, f"span[baseSalary] meta[{itemprop}]")
        return (
            parse_int(meta_tags[0]["attrs"].get("content")) if meta_tags else 0
        ) or 0

    title = extract_field(["h1.vacancy-card__title", ".vacancy-card__title"], "")
    description = extract_field(
        ["[description]", ".vacancy-card__description"], "", " "
    )
    tags = ", ".join(map(get_stripped_text, select(page, ".vacancy-card__skills-item")))
    if not title or match_label(rules, title, tags or description[:800]) == "Other":
        return None
    return dict(
        title=title,
        company=extract_field(
            ["[legalName]", ".vacancy-company-stats__name"], NOT_SPECIFIED
        ),
        salary_min=extract_salary_bound("minValue"),
        salary_max=extract_salary_bound("maxValue"),
        region=extract_field(
            [".vacancy-requirements__city", ".vacancy-card__location"], "Russia"
        ),
        skills_req=tags or description[:500],
        salary_text=extract_field(
            [".vacancy-card__salary"], NOT_SPECIFIED, " "
        ).replace("\xa0", " "),
    )


LIST_READERS = dict(
    feed=read_feed,
    remote=read_remote,
    registry=read_registry,
    card=read_card,
    anchor=read_anchor,
)


def read_valid_payloads(data_dir: str, source: str) -> list[dict]:
    by_id = {
        row["payload_id"]: row
        for row in records(read_stored_table(data_dir, "payloads"))
    }
    return [
        row
        for _, row in sorted(by_id.items())
        if row["source"] == source and row["status"] == 200 and row["body"]
    ]


def build_list_source_table(data_dir: str, source: str) -> list[dict]:
    """Return a list source's rows in arrival order, deduplicated by link."""
    rules = records(read_stored_table(data_dir, "specialty_rules"))
    by_link = {}
    for payload in read_valid_payloads(data_dir, source):
        for item_no, row in enumerate(LIST_READERS[source](payload["body"]), 1):
            if row and (
                source != "registry"
                or match_label(rules, row["title"], row["skills_req"]) != "Other"
            ):
                by_link.setdefault(
                    row["link"],
                    {**row, "payload_id": payload["payload_id"], "item_no": item_no},
                )
    return list(by_link.values())


def parse_detail_pages(data_dir: str) -> list[dict]:
    rules = records(read_stored_table(data_dir, "specialty_rules"))
    return [
        {"payload_id": payload["payload_id"], "link": payload["url"], **row}
        for payload in read_valid_payloads(data_dir, "board")
        if payload["kind"] == "detail" and (row := read_detail(payload["body"], rules))
    ]


def build_board_table(data_dir: str) -> list[dict]:
    """Return the board table's rows in arrival order after ingesting all pages."""
    by_link = {}
    for row in records(
        read_stored_table(data_dir, "board_listings")
        .sort_by("row_id")
        .drop_columns("row_id")
    ):
        by_link.pop(row["link"], None)
        by_link[row["link"]] = {**row, "payload_id": None}
    new_links = set(run_reference_sql("new_board_links", data_dir)["link"].to_pylist())
    for row in parse_detail_pages(data_dir):
        for link in new_links & {row["link"], row["link"] + "/"}:
            by_link.setdefault(link, {**row, "link": link})
    return list(by_link.values())


def read_csv_records(data_dir: str) -> list[dict]:
    parsed_rows = []
    for file in records(read_stored_table(data_dir, "source_files").sort_by("file_id")):
        content = (file["content"] or "").removeprefix("\ufeff").replace("\r\n", "\n")
        if file["source"] not in LISTING_COLUMNS or content.count('"') % 2:
            continue
        header, *lines = [
            line for line in csv.reader(io.StringIO(content)) if line
        ] or [[]]
        if any(len(line) > len(header) for line in lines):
            continue
        column_names = [
            "pub_date" if name.lower() == "date" else name.lower() for name in header
        ]
        for record_no, line in enumerate(lines, 1):
            row = dict.fromkeys(RECORD_COLUMNS)
            for name, value in zip(column_names, line):
                is_null = value in (
                    "",
                    "NA",
                    "N/A",
                    "n/a",
                    "NULL",
                    "null",
                    "None",
                    "NaN",
                    "nan",
                )
                if name in LISTING_COLUMNS[file["source"]] and not is_null:
                    row[name] = (
                        number(value) if name in ("salary_min", "salary_max") else value
                    )
            parsed_rows.append(
                {
                    "file_id": file["file_id"],
                    "record_no": record_no,
                    "source": file["source"],
                    **row,
                }
            )
    return parsed_rows


def as_source_tables(rows_by_source: dict[str, list[dict]]) -> dict[str, pa.Table]:
    """Build all six source tables from rows in arrival order, as input to the reference SQL merge."""
    tables = {}
    for source in LISTING_COLUMNS:
        fields = to_arrow_schema(INPUT_SCHEMAS[f"{source}_listings"])
        schema = pa.schema(
            [
                (
                    field.with_type(pa.float64())
                    if field.name.startswith("salary_m")
                    else field
                )
                for field in fields
            ]
        )
        rows = [
            {**row, "row_id": row_id}
            for row_id, row in enumerate(rows_by_source.get(source, []))
        ]
        tables[f"{source}_listings"] = pa.Table.from_pylist(rows, schema)
    return tables
