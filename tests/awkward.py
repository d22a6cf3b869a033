"""Generate a small dataset of edge-case values, skewed so that one hot key covers about a third of each table.

All data is synthetic, and the malformed strings are intentional.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, timedelta
from html import escape
from pathlib import Path

from joblens.schemas import LISTING_COLUMNS, SOURCES
from tests.samples import board_link, list_page, payload
from tests.support import RULES, DataFolder, utc

TITLES = [
    *["Senior Backend Developer"] * 8,
    *(
        f"{level} Developer, team {team}"
        for level in ("Lead", "junior", "Стажёр")
        for team in "abc"
    ),
    "senior  backend\xa0developer!",
    "Senior Backend Developer for payments",
    "Senior Backend Developer for payments 🚀 now",
    " ".join(f"word{number}" for number in range(14)),
    " ".join(f"word{number}" for number in range(1, 15)),
    " ПРОГРАММИСТ 1С\r\n",
    "Back—end/QA",
    "QA 🚀",
    'CI/CD "lead" \\',
    "Head baker",
    "Not specified",
    "—",
    "",
    None,
]
COMPANIES = [
    *["Агентство"] * 6,
    "ООО «Агентство»",
    "Acme",
    " Acme\t",
    "ACME, Inc.",
    "\uff21cme",
    "🚀 x",
    "LLC",
    "nan",
    "Unknown",
    " ",
    None,
]
LOCATIONS = [
    *["Town"] * 5,
    "Town,",
    " town ",
    "Twon",
    "Йошкар",
    "Йошкар",
    "*",
    "all",
    "NONE",
    "nan",
    "",
    None,
    "\ufffd",
    "🚀",
]
SPECIALTIES = [
    *["Backend"] * 5,
    " Backend\xa0",
    "backend",
    "QA",
    "Software",
    "Data Engineer",
    "Other",
    "None",
    "NaN",
    "*",
    "",
    None,
]
SKILLS = [
    "SQL",
    "sql ",
    "Docker",
    "Power\xa0 BI",
    "c++",
    "Go",
    "Remote",
    "английский",
    "a–b",
    "x" * 40,
    "",
    "nan",
]
SALARY_BOUNDS = [
    None,
    None,
    0,
    0,
    -5,
    1,
    25_000,
    80_000,
    100_000,
    110_000,
    300_000,
    9_000_000,
]
SALARY_TEXTS = [
    "от 100 000 до 120\xa0000 ₽",
    "110000 руб.",
    "$5,000 or 2025 USD",
    "500 in 2024",
    "€ 900",
    "1" * 24,
    "70 000, по договорённости",
    "не  указана 5000",
    "Not specified",
    " ",
    None,
]
SALARY_MIDPOINTS = [
    *[100_000.0] * 5,
    0.0,
    -0.0,
    -1.0,
    0.5,
    25_000.0,
    80_000.0,
    3e5,
    4e5,
    5e5,
    1e22,
    math.nan,
    math.inf,
    None,
]
DATE_STRINGS = [
    "2025-03-01T01:30:00+03:00",
    "2024-02-29",
    "2025-02-30",
    "вчера",
    "Not specified",
    None,
]


class _RandomDataGenerator(random.Random):
    def link(self) -> str | None:
        canonical = board_link(
            self.choice([1, self.randint(1, 150), self.randint(1, 150)])
        )
        variants = [
            canonical[:-1],
            canonical + "/",
            f" {canonical}\n",
            canonical.upper(),
            "https://www.anchor.example" + canonical,
        ]
        return self.choice([*[canonical] * 12, *variants, "No link", "/", "", None])

    def time(self):
        day = utc(2024, 12, 29) + timedelta(
            days=self.choice([0, 1, 15, 30, 110, 111, 200, self.randint(110, 140)])
        )
        return self.choice(
            [
                None,
                *[day] * 3,
                *[day - timedelta(microseconds=1)] * 2,
                day + timedelta(hours=1),
            ]
        )

    def tags(self) -> list[str]:
        if self.random() < 0.03:
            return [f"tool {number}" for number in self.sample(range(16), 14)]
        return self.choices(SKILLS, k=self.randint(0, 9))

    def listing(self) -> dict:
        skills = self.choice(
            [
                None,
                "Не указано",
                *[self.choice([", ", ";\r\n", " / ", "|"]).join(self.tags())] * 8,
            ]
        )
        location = self.choice(LOCATIONS)
        salary_text = self.choice(SALARY_TEXTS)
        return {
            "title": self.choice(TITLES),
            "company": self.choice(COMPANIES),
            "salary_min": self.choice(SALARY_BOUNDS),
            "salary_max": self.choice(SALARY_BOUNDS),
            "link": self.link(),
            "pub_date": self.choice(DATE_STRINGS),
            **dict(
                location=location,
                region=location,
                salary=salary_text,
                salary_text=salary_text,
                skills=skills,
                skills_req=skills,
            ),
        }

    def posting(self) -> dict:
        row = self.listing()
        return {
            **row,
            "url": row["link"],
            "source": self.choice(["board", "card", "Unknown", None]),
            "specialty": self.choice(SPECIALTIES),
            "salary_mid": self.choice(
                [
                    self.choice(SALARY_MIDPOINTS),
                    round(self.lognormvariate(11.5, 0.5), -3),
                ]
            ),
            "published_at": self.choice([None, None, None, date(2024, 10, 31)]),
            "collected_at": self.time(),
        }

    def body(self, source: str):
        rows = [self.listing() for _ in range(self.randint(0, 5))]
        escaped_rows = [
            {name: escape(str(value or "")) for name, value in row.items()}
            for row in rows
        ]
        if source == "remote":
            return [
                None,
                *(
                    {
                        **row,
                        "position": row["title"],
                        "url": row["link"],
                        "tags": self.tags(),
                    }
                    for row in rows
                ),
            ]
        if source == "registry":
            jobs = [
                {
                    "job-name": row["title"],
                    "vac_url": row["link"],
                    "salary_max": row["salary_max"],
                }
                for row in rows
            ]
            return {"results": {"vacancies": [{"vacancy": job} for job in jobs]}}
        items = "".join(_MARKUP_TEMPLATES[source].format(**row) for row in escaped_rows)
        return f"<rss><channel>{items}</channel></rss>" if source == "feed" else items

    def payload(self, payload_id: int) -> dict:
        source = self.choice([*SOURCES, "board", "board", "board"])
        common_fields = dict(
            payload_id=payload_id, batch_id=self.randint(1, 3), fetched_at=self.time()
        )
        common_fields.update(
            status=self.choice([*[200] * 10, 503, None]),
            search_term=self.choice(["a", "a ", "b", "", None]),
        )
        if source != "board":
            return payload(
                source,
                self.choice([*[self.body(source)] * 10, "<cut", None]),
                **common_fields,
            )
        if self.random() < 0.5:
            return list_page(1, *self.choices(range(100, 190), k=4), **common_fields)
        url = board_link(self.randint(100, 200)).rstrip(self.choice(["", "/"]))
        return payload(
            "board", self.body("board"), kind="detail", url=url, **common_fields
        )

    def source_file(self) -> dict:
        source = self.choice(SOURCES)
        buffer = io.StringIO()
        columns = self.sample(
            list(LISTING_COLUMNS[source]),
            len(LISTING_COLUMNS[source]) - self.randint(0, 1),
        )
        writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
        writer.writerow(
            {name: "Date" if name == "pub_date" else name.title() for name in columns}
        )
        writer.writerows(self.listing() for _ in range(self.randint(0, 8)))
        content = self.choice(["\ufeff", ""]) + buffer.getvalue()
        return {
            "source": source,
            "content": self.choice(
                [*[content] * 6, content[:-25], content + "," * 9, None]
            ),
        }


_MARKUP_TEMPLATES = {
    "feed": "<item><title>{company}:{title}</title><link>{link}</link></item>",
    "anchor": '<div><a href="/vakansii/{link}">{title}</a><p>{salary}<p>{region} | {company}</div>',
    "card": (
        '<div class="vacancy-card"><div class="vacancy-card__title"><a href="/{link}">{title}</a></div>'
        '<time class="basic-date" datetime="{pub_date}"></time><div class="basic-salary">{salary}</div></div>'
    ),
    "board": (
        '<h1 class="vacancy-card__title">{title}</h1><b class="vacancy-card__salary">{salary}</b>'
        '<i class="vacancy-card__skills-item">{skills}</i>'
    ),
}


def write_edge_case_tables(root: Path, seed: int = 1) -> str:
    generator = _RandomDataGenerator(seed)
    folder = DataFolder(root)
    for source in SOURCES:
        folder.add(
            f"{source}_listings",
            [
                {**generator.listing(), "row_id": row_id}
                for row_id in range(60, -20, -1)
            ],
        )
    batches = [
        {
            **generator.listing(),
            "batch_id": generator.randint(-1, 3),
            "scraped_at": generator.time(),
        }
        for _ in range(300)
    ]
    payloads = [generator.payload(payload_id) for payload_id in range(200, -20, -1)]
    location_names = {
        "Town,": "Town",
        "Twin": "Twin City",
        "Йошкар": "Yoshkar",
        "": "Nowhere",
    }
    return (
        folder.add("board_batches", batches)
        .add("payloads", payloads + payloads[:30] * 3)
        .add("source_files", [generator.source_file() for _ in range(80)])
        .add(
            "posting_archive",
            [
                {**generator.posting(), "posting_id": posting_id}
                for posting_id in range(-50, 550)
            ],
        )
        .add("stack_postings", [generator.listing() for _ in range(80)])
        .add(
            "specialty_rules",
            [
                *RULES,
                *RULES[:2],
                {"priority": 3, "label": "API", "pattern": "payments"},
            ],
        )
        .add(
            "location_names",
            [
                {"location": raw, "loc_en": english}
                for raw, english in location_names.items()
            ],
        )
        .path
    )
