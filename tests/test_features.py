"""Text features and evaluation reports against plain-Python versions."""

import math
from collections import Counter, defaultdict

import pytest

from commentpulse.operators.features import english_stop_words
from commentpulse.plans import scoring, training
from commentpulse.sources.tables import read_table
from tests.brute_force import decode_one, label, score_one


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def rows(spark, small):
    """Row id -> words that are no stop words."""
    stops = set(english_stop_words())
    return {r.row_id: [w for w in r.cleaned_data if w is None or w.lower() not in stops]
            for r in read_table(spark, small, "labelled_tokens").collect() if r.cleaned_data is not None}


def test_roc_curve_of_the_lexicon(spark, small):
    values = {r.token: r.valence for r in read_table(spark, small, "lexicon").collect()}
    roles = {r.token: (r.role, r.weight) for r in read_table(spark, small, "modifiers").collect()}
    scored = [(score_one(r.text, values, roles)[1][3], r.label == 2) for r in read_table(spark, small, "labelled_texts").collect()
              if r.text is not None and r.label is not None]
    positives = sum(y for _, y in scored)
    points, area, last = {}, 0.0, (0.0, 0.0)
    for t in [*sorted({s for s, _ in scored}, reverse=True), None]:
        above = [y for s, y in scored if t is None or s >= t]
        tpr, fpr = sum(above) / positives, (len(above) - sum(above)) / (len(scored) - positives)
        area, last = area + (fpr - last[1]) * (tpr + last[0]) / 2, (tpr, fpr)
        if t is not None:
            points[t] = (tpr, fpr)
    rows = training.lexicon_roc_curve(spark, small).collect()
    assert {r.threshold: (r.tpr, r.fpr) for r in rows} == points and len(rows) == len(points)
    assert {round(r.auc, 9) for r in rows} == {round(area, 9)}


def test_reports_of_scored_messages(spark, small):
    values = {r.token: r.valence for r in read_table(spark, small, "lexicon").collect()}
    roles = {r.token: (r.role, r.weight) for r in read_table(spark, small, "modifiers").collect()}
    videos, sources, windows, n = defaultdict(list), defaultdict(list), defaultdict(list), 0
    kinds = Counter()
    for r in read_table(spark, small, "raw_messages").collect():
        m = decode_one(None if r.value is None else bytes(r.value))
        kinds[m["kind"], m["status"]] += 1
        if m["status"] != "ok":
            continue
        compound = score_one(m["text"], values, roles)[1][3]
        source, item = (m["live_chat_id"], m["message_id"]) if m["kind"] == "chat" else (m["video_id"], m["comment_id"])
        n += 1
        start = r.event_time.replace(minute=r.event_time.minute // 5 * 5, second=0, microsecond=0)
        windows[start, m["kind"]].append((label(compound), compound * 100))
        if source is not None:
            sources[m["kind"], source].append((item, r.event_time))
            if m["kind"] == "comment":
                videos[source].append((label(compound), compound * 100))
    assert {(r.kind, r.status): r.rows for r in scoring.message_accounting(spark, small).collect()} == kinds
    got = {(r.kind, r.source_id): (r.messages, r.distinct_items, r.first_event, r.last_event, r.share) for r in scoring.source_activity(spark, small).collect()}
    assert got == {k: (len(x), len({i for i, _ in x} - {None}), min(t for _, t in x), max(t for _, t in x), len(x) / n) for k, x in sources.items()}

    def summary(rows):
        counts = Counter(s for s, _ in rows)
        return counts["positive"], counts["neutral"], counts["negative"], pytest.approx(sum(c for _, c in rows) / len(rows))

    found = {r.video_id: (r.positive, r.neutral, r.negative, r.mean_compound) for r in scoring.sentiment_by_video(spark, small).collect()}
    assert found == {v: summary(rows) for v, rows in videos.items()}
    found = {(r.window_start, r.kind): (r.positive, r.neutral, r.negative, r.mean_compound) for r in scoring.sentiment_by_window(spark, small).collect()}
    assert found == {k: summary(rows) for k, rows in windows.items()}
