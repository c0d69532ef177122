"""Builders for test rows and HTML pages. All publishers, URLs and headlines are synthetic."""

import random
from datetime import datetime, timedelta
from html import escape

BASE_TIMESTAMP = datetime(2024, 3, 8, 7, 14, 50)


def hours_later(hours: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(hours=hours)


def item(
    link="a", title="제목", press="가람일보", labels=("3일 전",), summary="은행 횡령"
) -> str:
    """Build the HTML for one article in a listing, omitting fields that are None."""
    source = (
        "" if press is None else f'<a class="info press">{escape(press, False)}</a>'
    )
    spans = "".join(f'<span class="info">{label}</span>' for label in labels)
    href = "" if link is None else f' href="{escape(link)}"'
    heading = (
        "" if title is None else f'<a class="news_tit"{href}>{escape(title, False)}</a>'
    )
    body = (
        ""
        if summary is None
        else f'<div class="news_dsc">{escape(summary, False)}</div>'
    )
    return f'<li><div class="info_group">{source}{spans}</div>{heading}{body}</li>'


def listing(*items: str) -> str:
    return f'<html><body><ul class="list_news">{"".join(items)}</ul></body></html>'


def directory_page(*entries: tuple[str, str]) -> str:
    anchor = (
        """<a class="list_press nclicks('rig.renws2pname')" href="/list?{1}">{0}</a>"""
    )
    return "".join(anchor.format(*entry) for entry in entries)


def _with_stored_at(fields: dict) -> dict:
    fields = {"keyword": "은행", "crawled_at": BASE_TIMESTAMP, **fields}
    return {"stored_at": fields["crawled_at"], **fields}


def result_page(fetch_id: int, html: str | None, **fields) -> dict:
    return _with_stored_at(
        {"fetch_id": fetch_id, "html": html, "spec_id": 1, "page_offset": 1, **fields}
    )


def poll(poll_id: int, hours: float, *items: str, **fields) -> dict:
    page = {
        "poll_id": poll_id,
        "crawled_at": hours_later(hours),
        "html": listing(*items),
    }
    return _with_stored_at(page | fields)


def article(seq: int, **fields) -> dict:
    return _with_stored_at({"spec_id": 1, "seq": seq, "page_offset": 1, **fields})


def noun_doc(seq: int, nouns: list | None, **fields) -> dict:
    return _with_stored_at({"spec_id": 1, "seq": seq, "nouns": nouns, **fields})


def generate_duplicate_stories(
    seed: int, n_docs: int, n_words: int = 150
) -> list[list[str | None]]:
    """Generate noun lists with exact and near duplicates, edit chains, outliers and empty texts."""
    rng = random.Random(seed)
    vocabulary = [f"word{i}" for i in range(n_words)]
    base_story = rng.choices(vocabulary, k=14)
    documents = [base_story, ["a", None], [""], ["Word1, WORD2"]]
    while len(documents) < n_docs:
        draw = rng.random()
        nouns = list(base_story if draw < 0.3 else rng.choice(documents[-6:]))
        if draw > 0.85 or len(nouns) < 5:
            nouns = rng.choices(vocabulary, k=rng.randint(3, 14))
        for _ in range(rng.choice((0, 1, 1, 2))):
            nouns[rng.randrange(len(nouns))] = rng.choice(vocabulary)
        documents.append(nouns)
    rng.shuffle(documents)
    return documents
