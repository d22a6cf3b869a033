"""Factories for small input rows. All companies, pages and links in the tests are synthetic."""

from __future__ import annotations

import json

from tests.support import utc


def payload(source: str, body, **fields) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = dict(
        batch_id=1,
        kind="list",
        url=f"https://{source}.example/",
        status=200,
        fetched_at=utc(2025, 3, 3),
    )
    return {**defaults, "source": source, "body": text, **fields}


def board_link(vacancy_id: int | str) -> str:
    return f"https://board.example/vacancy/{vacancy_id}/"


def list_page(*vacancy_ids: int | str, **fields) -> dict:
    return payload(
        "board",
        "".join(
            f'<a href="/vacancy/{vacancy_id}/">job</a>' for vacancy_id in vacancy_ids
        ),
        **fields,
    )


def detail_page(vacancy_id: int, title: str = "Backend developer", **fields) -> dict:
    body = f'<h1 class="vacancy-card__title">{title}</h1>'
    return payload(
        "board", body, **{"kind": "detail", "url": board_link(vacancy_id), **fields}
    )


def listing(name: str, **fields) -> dict:
    """Build a row compatible with every source table. It produces a posting unless ``fields`` make it invalid."""
    salary_fields = dict(
        salary_min=100_000, salary="100 000 ₽", salary_text="100 000 ₽"
    )
    return {
        "title": f"Developer {name}",
        "company": "Acme",
        "link": f"https://jobs.example/{name}",
        **salary_fields,
        **fields,
    }


def posting(**fields) -> dict:
    defaults = dict(
        source="board",
        title="Developer",
        company="Acme",
        location="Town",
        specialty="Backend",
    )
    return {
        **defaults,
        "salary_mid": 100_000.0,
        "url": "https://jobs.example/1",
        "collected_at": utc(2025, 3, 3),
        **fields,
    }
