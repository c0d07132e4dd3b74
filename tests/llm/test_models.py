"""The corpus operators with fitted models, on texts made up for the tests."""

import os
import re

import pytest

import corpus_pipeline
from commentpulse.llm import queries
from commentpulse.llm.language import fit_language_model, identify_languages, keep_identified, pages_as_texts
from commentpulse.llm.licenses import scan_licences
from commentpulse.llm.pii import find_personal_data

# Invented personal data: the addresses, numbers and keys belong to nobody.
PERSONAL = [
    None, "", "nothing here", "mail a.b+c@example.org, or x@y.z%q@r.s and @no @a.b c@d",
    "hosts 10.0.0.1 and 1.2.3.4.5 and 256.1.1.1 and 010.020.030.040 and 1.2.3",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111222222",
    "call +1 (212) 555-0147 or +49 30 1234567, not +12 34", "😀 é@x.de ü@b.co 😀 +33 1 23 45 67 89.",
    "phone: (212) 555-0147, mobile 0171 2345678", 'token = "3f2a9c4b5d6e7f8091a2b3c4d5e6f708192a3b4c"', "version 12.34.5678 of 2024-05-06",
    "a" * 20000 + "@", "1" * 20000, "1 " * 9000, "." * 5000 + "@" * 5000,
]
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def fixed_spans(text):
    for kind, pattern in FORMATS.items():
        if kind == "email" and len(text) > 9000:
            continue  # the plain pattern is quadratic there, and these texts have no address
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else None,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, m.start(), m.end()


def test_personal_data(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(PERSONAL)], "doc_id int, text string, found string")
    got = {r.id: r for r in find_personal_data(docs).collect()}
    for i, text in enumerate(PERSONAL):
        assert [(x.kind, x.start, x.end) for x in got[i].fixed] == list(fixed_spans(text or "")), text[:60]
    added = {i: [(x.kind, PERSONAL[i][x.start:x.end]) for x in r.added] for i, r in got.items() if r.added}
    assert ("phone", "(212) 555-0147") in added[8] and ("secret", "3f2a9c4b5d6e7f8091a2b3c4d5e6f708192a3b4c") in added[9]
    assert not {2, 10} & set(added)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_a_text_with_very_many_addresses(spark):
    text = " ".join(f"10.0.{i % 256}.7 a{i}@b.org" for i in range(100_000))
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).selectExpr("size(fixed) n", "fixed[99999] mail", "fixed[199999] ip").first()
    assert row.n == 200_000 and row.mail.end == len(text) and row.ip.start == text.rindex("10.0.")


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = fit_language_model(docs.where("doc_id % 2 = 0"))
    rows = identify_languages(docs.where("doc_id % 2 = 1"), model, host_col="source")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    found = rows.collect()
    assert sum(r.language == truth[r.id] for r in found) >= 0.98 * len(found)
    assert sum(r.accepted for r in found) >= 0.98 * len(found)


def test_markup_and_host_decide_short_texts(spark):
    texts = [(i, "the house and the garden", "en.example.org", "en") for i in range(40)] + [(i, "das haus und der garten", "x.example.de", "de") for i in range(40, 80)]
    texts += [(80, "o", "x.example.de", None), (81, "o", "new.example.de", "de"), (82, "o", "en.example.org", "en"), (83, " 12 ", None, None), (84, None, None, "de")]
    table = spark.createDataFrame(texts, "doc_id int, text string, host string, declared string")
    model = fit_language_model(table.selectExpr("doc_id", "text", "declared lang").where("doc_id < 80"))
    got = {r.id: r for r in identify_languages(table, model, host_col="host", declared_col="declared").collect()}
    assert [got[i].language for i in range(80, 85)] == ["de", "de", "en", None, None]
    assert [got[i].accepted for i in range(80, 85)] == [True, True, True, False, False]
    kept = keep_identified(table, model, host_col="host")
    assert kept.columns == table.columns and kept.count() == 83
    unlabelled = fit_language_model(table.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert keep_identified(table, unlabelled).count() == 83
    assert keep_identified(table.limit(0), unlabelled).count() == 0


def test_text_of_pages(spark):
    page = '<!doctype html><HTML lang="de-AT"><style>p{}</style><p>Gr&uuml;&szlig;e <!-- no --> an <b>alle</b><script>x = "</p>"'
    rows = [(1, "https://u@Www.Example.at:80/de", page), (2, "nowhere", ""), (3, None, None)]
    got = pages_as_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert " ".join(got[0].text.split()) == "Grüße an alle" and (got[0].host, got[0].declared) == ("www.example.at", "de")
    assert (got[1].text, got[1].host, got[1].declared, got[2].text, got[2].host) == ("", None, None, None, None)


def test_licence_notices(spark):
    prose = ["the river runs under the old bridge in town", "we walked for hours and found nothing at all", "a permission slip is due on monday"]
    notices = {"mit": "This project is licensed under the MIT License.", "apache": "licensed under the Apache License, version 2.0!",
               "gpl": "This work is licensed under the GNU General Public License, version 2."}
    rows = [(i, f"{prose[i % 3]} {i}\n{prose[(i + 1) % 3]}", 0) for i in range(30)] + [(100 + i, f"{prose[i]}\n{n}", 1) for i, n in enumerate(notices.values())]
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:"
    changed = bsd.replace("# modification", "# any modification")  # no notice has the words at this break
    rows += [(110, f"{prose[0]}\n{bsd}\n{prose[1]}", 1), (111, f"{prose[0]}\n\n{changed}\n \n{prose[1]}", 1)]
    docs = spark.createDataFrame([*rows, (200, None, 0), (201, "", 0)], "doc_id int, text string, words int")
    found = scan_licences(docs).where("family <> 'unknown'").collect()
    assert sorted((r.id, r.paragraph, r.family) for r in found) == [*((100 + i, 1, k) for i, k in enumerate(notices)), (110, 1, "bsd"), (111, 2, "bsd")]
    assert scan_licences(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), tables).columns == docs.columns
    pieces = corpus_pipeline.run(spark, tables)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    hit = {r.doc_id for r in queries.benchmark_contamination(spark, tables).where("n_hit > 30").collect()}
    assert 0.6 * docs.select("doc_id").distinct().count() < len(kept) and not kept & hit
