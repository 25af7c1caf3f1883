"""All credentials here are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random
import re

from panelforge.llm.secret_scan import secret_report

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known_spans(text):
    text, out = text or "", []
    out += [("assign", m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    out += [("access", m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [("hex", m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    order = ["assign", "access", "hex"]
    return [f"{k}:{a}:{b}" for k, (a, b) in sorted(out, key=lambda s: (s[1][0], order.index(s[0])))]


def test_known_formats_equal_regular_expressions(spark):
    draw = random.Random(5)
    parts = ["password=", "Api_Key : '", "token\" = \"", "secret:", "AKIA", "abcdef0123456789", "0123456789abcdef01", "ABCDEF0123456789", "é", "\U0001f600", " ", "\n", "short", "x" * 12, "=", "api_key", "TOKEN=", "passwd  =  a.b-c_d/e+f="]
    docs = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 30)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "word " * 40_000 + "AKIA" + "Z9" * 9), (1, "again"), (1, "again"), (None, "token=123456789012")]
    rows = secret_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == len(docs)
    expected = {(i, ",".join(known_spans(t))) for i, t in docs}
    assert {(r.doc_id, ",".join(s for s in r.spans.split(",") if not s.startswith("random"))) for r in rows} == expected
    digests = {hashlib.sha256(s.encode()).hexdigest() for _, s in expected}
    assert {r.base_sha256 for r in rows} == digests
    assert all(r.n_assign == r.spans.count("assign:") and r.n_hex == r.spans.count("hex:") for r in rows)


def test_random_tokens_stand_out_from_words(spark):
    draw = random.Random(7)
    syllables = "the an ing er tion re on at en or ha nd st es it".split()
    word = lambda: "".join(draw.choice(syllables) for _ in range(12))
    key = lambda: base64.b64encode(draw.randbytes(24)).decode()
    docs = [(i, " ".join(word() for _ in range(10))) for i in range(200)]
    keys = {i: key() for i in range(500, 540)}
    docs += [(i, f"see {k} now") for i, k in keys.items()] + [(i, f"see {word()}{i} now") for i in range(600, 640)]
    rows = {r.doc_id: r for r in secret_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert sum(rows[i].n_random for i, k in keys.items() if re.search("[0-9]", k)) >= 30
    assert sum(r.n_random for i, r in rows.items() if i not in keys) <= 3


def test_random_tokens_are_found_without_other_tokens(spark):
    keys = ["9F3C07B1E85D42A6F01B7C9E3D5A8240", "kQzWvXbTjHgRpLxYcNfMsVdK", "q7Zt0XvB3nLw9KfR2yHc+8Ds", "MZ4XK7TQ2VJ6WPHB5RGY3LDN"]
    words = ["internationalizationservice", "getUserNameFromDatabase", "MAXIMUM_CONNECTION_COUNT", "a-title-of-some-length-2024"]
    for key in keys:
        assert [r.n_random for r in secret_report(spark.createDataFrame([(1, f"see {key} now")], "doc_id long, text string")).collect()] == [1]
    rows = secret_report(spark.createDataFrame(list(enumerate(keys + words)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.n_random} == set(range(len(keys)))


def test_no_documents(spark):
    assert secret_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
