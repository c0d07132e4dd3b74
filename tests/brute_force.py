"""Plain-Python, row-at-a-time versions of the decode and scoring rules.

They are deliberately naive (dicts and loops over one message at a time) and
serve only as an independent check of the Spark jobs in the tests.
"""

from __future__ import annotations

import json
import math
import re
import string

PAYLOAD_FIELDS = ["video_id", "comment_id", "live_chat_id", "message_id", "title", "description", "text"]


def decode_one(value: bytes | None) -> dict:
    out = {"status": "malformed", "kind": None, **{f: None for f in PAYLOAD_FIELDS}}
    if value is None or len(value) == 0:
        return out
    payload = value.decode("utf-8", "replace")
    try:
        obj = json.loads(payload, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for f in PAYLOAD_FIELDS:
        out[f] = obj[f] if isinstance(obj.get(f), str) else None
    if "live_chat_id" in obj:
        out["kind"] = "chat"
    elif "comment_id" in obj:
        out["kind"] = "comment"
    elif "video_id" in obj:
        out["kind"] = "video"
    if "text" not in obj:
        out["status"] = "skipped"
    elif not isinstance(obj["text"], str):
        out["status"] = "bad_text"
    else:
        out["status"] = "ok"
    return out


PUNCT = re.escape(string.punctuation)
EDGE = re.compile(rf"^[{PUNCT}]+|[{PUNCT}]+$")


def tokens_of(text: str) -> list[str]:
    out = []
    for piece in re.split(r"[ \t\n\r\f\v]+", text):
        if not piece:
            continue
        stripped = EDGE.sub("", piece)
        out.append(piece if len(stripped) <= 2 else stripped)
    return out


def _sign(x: float) -> float:
    return (x > 0) - (x < 0)


def round_half_up(x: float, places: int) -> float:
    scale = 10.0 ** places
    return math.floor(x * scale + 0.5) / scale


def score_one(text: str, lexicon: dict, modifiers: dict) -> tuple[list, tuple]:
    """Return (valences, (neg, neu, pos, compound))."""
    toks = tokens_of(text)
    words = [t.lower() for t in toks]
    uppers = [t.isupper() for t in toks]
    mixed = any(uppers) and not all(uppers)
    contrast = [i for i, w in enumerate(words) if modifiers.get(w, ("",))[0] == "contrast"]
    first_c = contrast[0] if contrast else None
    vals = []
    for i, w in enumerate(words):
        if w not in lexicon:
            vals.append(0.0)
            continue
        v = lexicon[w]
        if mixed and uppers[i]:
            v += 0.733 * _sign(v)
        for d, factor in ((1, 1.0), (2, 0.95), (3, 0.9)):
            j = i - d
            if j < 0:
                break
            pw = words[j]
            if pw in lexicon:
                continue
            role, weight = modifiers.get(pw, (None, None))
            if role == "degree":
                v += weight * factor * _sign(v)
            elif role == "negator":
                v *= weight
        if first_c is not None:
            if i < first_c:
                v *= 0.5
            elif i > first_c:
                v *= modifiers[words[first_c]][1]
        vals.append(v)
    bangs = text.count("!")
    qs = text.count("?")
    q = 0.0 if qs <= 1 else (qs * 0.18 if qs <= 3 else 0.96)
    e = 0.292 * min(bangs, 4) + q
    if not vals:
        return vals, (0.0, 0.0, 0.0, 0.0)
    total = 0.0
    for v in vals:
        total += v
    s = total + _sign(total) * e
    compound = round_half_up(s / math.sqrt(s * s + 15), 4)
    p = n = 0.0
    z = 0
    for v in vals:
        if v > 0:
            p += v + 1
        elif v < 0:
            n += -v + 1
        else:
            z += 1
    if p > n:
        p += e
    elif n > p:
        n += e
    t = p + n + z
    return vals, (round_half_up(n / t, 3), round_half_up(z / t, 3), round_half_up(p / t, 3), compound)


def label(compound: float) -> str:
    if compound >= 0.05:
        return "positive"
    if compound <= -0.05:
        return "negative"
    return "neutral"
