"""All addresses and numbers in these tests are synthetic or taken from published examples."""

import random
import re
from itertools import accumulate
from operator import add

import pytest
from pyspark.sql import functions as F

from bathecast.llm.expressions import prefix_scan
from bathecast.llm.personal_data import find_pii_spans, redact
from bathecast.llm.queries import pii_spans
from tests.llm.support import sha256
from tests.support.rows import table


def extract_digits(match):
    return [int(character) for character in match if character in "0123456789"]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}

MASKING_CASES = {
    None: None,
    "": "",
    "Nothing here, in version 2.0 of 12:30:45.": "Nothing here, in version 2.0 of 12:30:45.",
    "﻿😀 a.b@mail.example.com﻿, 10.0.0.255 😀": "﻿😀 <EMAIL>﻿, <IP> 😀",
    "10.0.0.256 and 4111 1111 1111 1112": "10.0.0.256 and 4111 1111 1111 1112",
    "+1 (269) 555-0196 4111111111111111 ends": "<TEL> <PAN> ends",
    "4111111111111111@example.com!": "<EMAIL>!",
    "To DE89 3704 0044 0532 0130 00 BIC": "To <IBAN> BIC",
    "GB82WEST12345698765432, not GB83WEST12345698765432": "<IBAN>, not GB83WEST12345698765432",
    "SSN: 123-45-6789": "SSN: <SSN>",
    "123-45-6789": "123-45-6789",
    "SSN: 666-45-6789": "SSN: 666-45-6789",
    "Ring 269-555-0196": "Ring <TEL>",
    "Order 269-555-0196": "Order 269-555-0196",
    "Order 4111-1111-1111-1111": "Order <CARD>",
    "At 2001:db8::8a2e:370:7334.": "At <IPV6>.",
}


def find_reference_spans(text):
    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, validator)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if validator(match.group())
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def examine(spark):
    columns = {
        "spans": find_pii_spans("text"),
        "masked": redact("text", find_pii_spans("text")),
    }

    def detect_and_redact(texts):
        df = table(
            spark, "text string, spans int, start int", [(text, 1, 2) for text in texts]
        ).withColumns(columns)
        return {row.text: row for row in df.collect()}

    return detect_and_redact


def test_query_matches_reference_regexes(spark, corpus_folder, corpus):
    result_df = pii_spans(spark, corpus_folder)
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows = {row.doc_id: row for row in result_df.collect()}
    assert len(rows) == len(corpus)
    for document in corpus:
        spans, row = find_reference_spans(document["text"]), rows[document["doc_id"]]
        serialized = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(serialized)) and set(
            serialized
        ) <= set(row.spans.split(","))
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]


def test_safe_patterns_match_reference_regexes_on_random_text(examine):
    parts = [
        *"@@..--+  ()a_é😀\n",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "a@b.c",
        "4111111111111111",
        "+49 30 1234",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    for text, row in examine(texts).items():
        assert [
            tuple(span)[:3] for span in row.spans if span.kind in REFERENCE_DETECTORS
        ] == find_reference_spans(text), text


def test_masking_depends_on_validators_and_context(examine):
    assert {
        text: row.masked
        for text, row in examine([*MASKING_CASES, *MASKING_CASES]).items()
    } == MASKING_CASES
    assert examine([]) == {}


def test_context_words_adjust_confidence_score(examine):
    expected = {
        "1.2.3.4": 0.75,
        "Server: 1.2.3.4": 1.0,
        "1.2.3.4 release": 0.55,
        "server" + " x" * 30 + " 1.2.3.4": 0.75,
    }
    assert {
        text: row.spans[0].score for text, row in examine(expected).items()
    } == expected


def test_handles_long_repetitive_text_and_many_spans(examine):
    expected = {
        "a" * 500_000 + " 1.1.1.1": "a" * 500_000 + " <IP>",
        "1" * 500_000: "1" * 500_000,
        "+" + "1 " * 200_000: "+" + "1 " * 200_000,
        "a@b" + ".c" * 200_000: "<EMAIL>",
        "é a@b.c " * 20_000: "é <EMAIL> " * 20_000,
    }
    assert all(row.masked == expected[text] for text, row in examine(expected).items())


def test_prefix_scan_computes_running_sums_and_maxima(spark):
    arrays = [[(7 * n) % 11 for n in range(length)] for length in range(27)]
    df = table(spark, "values array<int>", [(values,) for values in arrays])
    for values, totals, maxima in df.select(
        "values", prefix_scan(df[0], add), prefix_scan(df[0], F.greatest)
    ).collect():
        assert (totals, maxima) == (
            list(accumulate([0, *values])),
            list(accumulate([0, *values], max)),
        )
