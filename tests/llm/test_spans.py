"""Secrets and personal data; every credential, card and address here is made up for the test."""

import re

import pytest

from workforge.llm import personal_data, secrets

ALLOW = re.compile("|".join(secrets.ALLOW))
KEY = "q8ZrT3vXw9LmN2pKs7Yd"


def kinds(spans, text):
    return [(s[0], text[s[1]:s[2]]) for s in spans]


@pytest.mark.parametrize("text, want", [
    ("é token = \"abcdefghijkl\" end", [("assign", "token = \"abcdefghijkl")]),
    ("PassWord:short token=secret: abcdefghijklmnop", []),
    ("xAKIAABCDEFGHIJKLMN", [("access", "AKIAABCDEFGHIJKLMN")]),
    ("deadbeefdeadbeef0", [("hex", "deadbeefdeadbeef0")]),
    ("DEADBEEFDEADBEEF", []),
    (f"see {KEY} here", [("entropy", KEY)]),
    ("sha256-Q8zRt3vXw9LmN2pKs7Yd", []),
    ("toſecret toKen=abcdefghijklmnop", []),
    ("1111111111111111111111111111", [("hex", "1" * 28)]),
])
def test_secrets(text, want):
    assert kinds(secrets.find_secrets(text, ALLOW), text) == want


def test_windows_equal_entropy_computed_anew():
    from collections import Counter
    from math import log2
    string = "aaaaaaaaaaaaaaaaaaaaQ8zRt3vXw9LmN2pKs7YdbbbbbbbbbbbbbbbbbbbbbbR4" * 2
    places = set()
    for k in range(len(string) - 19):
        w = string[k:k + 20]
        bits = -sum(n / 20 * log2(n / 20) for n in Counter(w).values())
        if bits >= secrets.MIXED_BITS and re.search("[a-z]", w) and re.search("[A-Z]", w) and re.search("[0-9]", w):
            places.update(range(k, k + 20))
    assert places and {p for a, b in secrets.dense_windows(string) for p in range(a, b)} == places


@pytest.mark.parametrize("text, want", [
    ("mail a.b@c.example.org, or @x.example", [("email", "a.b@c.example.org")]),
    ("@a.b@c.d@e.f", [("email", "a.b@c.d")]),
    ("1.2.3.4.5 and 1.2.3.256 and 0001.2.3.4", [("ip", "1.2.3.4"), ("ip", "0001.2.3.4")]),
    ("card 4111 1111-1111 1111.", [("card", "4111 1111-1111 1111")]),
    ("card 4111 1111 1111 1112", []),
    ("call +1 (555) 010-9999 now +12", [("phone", "+1 (555) 010-9999")]),
    ("iban GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32")]),
    ("7" * 30_000, []), ("a" * 30_000, []), (None, []), ("", []),
])
def test_personal_data(text, want):
    assert kinds(personal_data.find_spans(text), text) == want


def test_context_raises_the_score():
    near, far = (personal_data.find_spans(t)[0][3] for t in ("server 10.0.0.1", "about 10.0.0.1"))
    assert near > far


def test_reports_keep_every_row(table):
    docs = table([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "a@b.example", "x")], "doc_id long, text string, spans string")
    for found in (personal_data.personal_spans(docs), secrets.secret_spans(docs)):
        assert sorted((r.doc_id or 0, len(r.spans)) for r in found.collect())[1:] == [(1, 0), (2, 0), (2, 0)]
