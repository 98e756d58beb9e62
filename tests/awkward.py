"""A small set of input tables covering edge cases.

All names and texts are synthetic, and many are deliberately malformed. The data is skewed: one
critic, one author and one duplicate group each account for about a third of their table.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import review, write_table

TEXT_FRAGMENTS = (
    *"good great best bad awful worst film Movies the and a it dull dull witty plot cast".split(),
    *"dobry świetny zły nudny nie się Żółć naïve ÉCLAIR очень 静かで長い 𝒜𝒜".split(),
    *"isn't ISN’T wouldn't've don''t 'it's' it's2 tbh TBH, w/o rly? 2nite tl;dr".split(),
    *"3/5 85% a85% 1234% ７/１０ x² Ⅷ snake_case e\u0301e well-made !!! ... ★★★ 👍 ❤\ufe0f".split(),
    *(
        "7 out of\u00a010",
        "9 \n/ 10",
        "<b>",
        "</b>",
        "<br\n/>",
        "<>",
        "<",
        ">",
        "&amp;",
        "|",
    ),
    *(
        "http://x.example/a?b=1",
        "www.example",
        "www.",
        "httpd",
        "HTTP://UP.example",
        "https://",
    ),
    *('"quoted"', "back\\slash", "a\u200db", "⌚"),
)
SEPARATORS = (
    " ",
    " ",
    " ",
    " ",
    " ",
    "",
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\u00a0",
    "\u2009",
    "\u0085",
    "\v",
)
SCORES = (
    *"4/5 3.5/4 0/10 3/0 35/4 3,5/5 85% 150% 0 5 5.1 10 10.5 45 100 101 A+ b- F f F+ E".split(),
    *"1e1 -1 .5 5. ３/５ ★★★ 1/2/3".split(),
    *(
        "7 / 10",
        "7\t/\n10",
        "70 %",
        " 4/5 ",
        " a- ",
        "4/5\n",
        "\t8",
        "",
        " ",
        None,
        None,
        None,
    ),
)
DATES = (
    *"1800-01-01 1899-12-31 1900-01-01 2025-12-31 2026-01-01 2019-02-30 2020-02-29".split(),
    *(
        "2020-3-1",
        "2020-03-01 ",
        "2020-03-01\n",
        "2020-03-01T10:00",
        "2020",
        "0000-01-01",
    ),
    *("", None),
)


def _generate_text(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", " ", "\t", "!!!", "<p>", "42", "the film"])
    return "".join(
        rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS)
        for _ in range(rng.randint(1, 14))
    )


def _generate_reviews(rng: random.Random) -> list[dict]:
    critics = ["Hot"] * 12 + [
        "Ada",
        "ada",
        "Ada ",
        "Zoë",
        "Zoe\u0308",
        "𝒜",
        "～",
        "",
        " ",
        None,
    ]
    rows = []
    for i in range(700):
        review_date = date(2020, 3, 1) + timedelta(int(rng.expovariate(1 / 25)))
        rows.append(
            review(
                title_id=f"m/{int(rng.expovariate(1 / 5))}",
                critic_name=rng.choice(critics) if i % 12 else f"Once {i % 480}",
                top_critic=rng.random() < 0.9,
                publisher_name=rng.choice(
                    ["Daily", "Daily", "daily", "Écran", "", None]
                ),
                review_type=rng.choice(
                    ["Fresh", "Fresh", "Rotten", "Rotten", "fresh", "", None]
                ),
                review_score=rng.choice(SCORES),
                review_date=(
                    review_date.isoformat()
                    if rng.random() < 0.85
                    else rng.choice(DATES)
                ),
                review_content=_generate_text(rng),
                loaded_at=datetime(2020, 3, 1)
                + timedelta(hours=rng.choice([2000, 50000]) * rng.random()),
            )
        )
    for i in range(24):
        review_date = f"2020-02-{10 + i // 8}"
        campaign_fields = {
            "critic_name": "Shill",
            "review_score": "10/10",
            "publisher_name": "Solo",
        }
        rows.append(
            review(title_id=f"m/{i}", review_date=review_date, **campaign_fields)
        )
    for original_row in rng.sample(rows, 120):
        other_row = rng.choice(rows)
        changed_cols = rng.sample(
            ["review_score", "publisher_name", "review_type"], rng.randint(0, 3)
        )
        rows.append(
            {
                **original_row,
                **{name: other_row[name] for name in (*changed_cols, "loaded_at")},
            }
        )
    rows += [review(review_content="Sent again and again.")] * 420
    rows.append(
        review(review_content="An endless, dull plot. " * 1500 + "lastword 9/10")
    )
    rng.shuffle(rows)
    return rows


def _generate_titles(rng: random.Random) -> list[dict]:
    release_dates = ["2020-03-01", "2020-03-20", "2020-06-01", "1925-01-01"] * 4 + [
        "0001-01-01",
        *DATES,
    ]
    ratings = [0.0, 55.0, 87.5, 100.0, -5.0, 250.0, None, float("nan"), float("-inf")]
    return [
        {
            "title_id": f"m/{i}",
            "title": rng.choice(["Remake", "remake", f"Film {i}", f"Film {i}", None]),
            "release_date": rng.choice(release_dates),
            "consensus_rating": ratings[i % len(ratings)],
            "consensus_status": rng.choice(["Fresh", None]),
            "audience_rating": rng.choice(ratings),
            "audience_status": rng.choice(["Liked", "", None]),
            "studio": rng.choice(["Big", "big", "Small", None]),
        }
        for i in range(16)
    ]


def _generate_posts(rng: random.Random) -> list[dict]:
    offsets = [
        timedelta(hours=h) for h in (0, 1, 2.5, 24, 168, 169, 336, -24 * 365 * 52)
    ]
    jitter = [timedelta(microseconds=m) for m in (0, 0, 1, -1)]
    return [
        {
            "post_id": i,
            "review": _generate_text(rng),
            "sentiment": rng.choice([0, 0, 2, 2, 1, 3, None]),
            "author": rng.choice(["hot", "hot", "Hot", "", None, f"user{i % 40}"]),
            "title_id": rng.choice([f"m/{i % 20}", f"m/{i % 20}", None]),
            "posted_at": (
                datetime(2020, 3, 8) + rng.choice(offsets) + rng.choice(jitter)
                if i % 25
                else None
            ),
            "rating": rng.choice([1, 5, 6, 10, None]),
            "helpful_count": rng.choice([0, 1, 2, 30, None]),
        }
        for i in range(300)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    rows = [
        {
            "request_id": i,
            "submitted_at": datetime(2025, 1, 1) + timedelta(hours=i),
            "lang": rng.choice(["en", "en", "pl", "PL", None]),
            "review_text": _generate_text(rng) if i else "great " * 60,
            "declared_score": rng.choice(
                [1.0, 9.5, 0.0, 85.0, None, float("nan"), float("inf")]
            ),
            "reviews_last_7d": rng.choice([1, 40, None]),
            "days_since_release": rng.choice([-10, 30, None]),
            "positive_ratio": rng.choice([0.1, 0.5, None, float("nan")]),
        }
        for i in range(80)
    ]
    return rows + rows[::7]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    sentiments = ["positive", "negative"] * 3 + ["Positive", None]
    expansions = [
        ("isn't", "contraction", "is not"),
        ("it's", "contraction", "it is"),
        ("wouldn't've", "contraction", "wouldn't have"),
        ("TBH", "chat", "To Be Honest"),
        ("TBH", "chat", "To Be Honest"),
        ("W/O", "chat", "Without"),
        ("RLY?", "chat", "Really? TBH"),
        ("2NITE", "chat", '"Tonight" \\ $1'),
    ]
    stop_words = [
        ("the", "en"),
        ("the", "en"),
        ("and", "en"),
        ("nie", "pl"),
        ("plot", "pl"),
    ]
    tables = {
        "raw_reviews": _generate_reviews(rng),
        "raw_titles": _generate_titles(rng),
        "raw_corpus": [
            {"review": _generate_text(rng), "sentiment": rng.choice(sentiments)}
            for _ in range(80)
        ],
        "polish_reviews": _generate_posts(rng),
        "score_requests": _generate_requests(rng),
        "word_expansions": [
            dict(zip(("short_form", "kind", "expansion"), e)) for e in expansions
        ],
        "stop_words": [dict(zip(("word", "lang"), entry)) for entry in stop_words],
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
