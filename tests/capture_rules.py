"""Plain-Python statement of the capture jobs, used as a brute-force check.

Works on a list of (thread_id, page_seq, captured_at, body) tuples.
"""

from __future__ import annotations

import json


def _number_text(v):
    if isinstance(v, bool) or v is None:
        return None if v is None else ("true" if v else "false")
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _loads(text: str):
    return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def decode(body):
    """(status, payload or None)."""
    if body is None:
        return "no_body", None
    text = bytes(body).decode("utf-8", "ignore").strip()
    try:
        value = _loads(text)
    except ValueError:
        return "not_json", None
    if isinstance(value, str):
        try:
            value = _loads(value.strip())
        except ValueError:
            return "not_json", None
    if not isinstance(value, dict):
        return "not_object", value
    code = value.get("code")
    if isinstance(code, bool) or not isinstance(code, (int, float)) or code != 0:
        return "bad_code", value
    return "ok", value


def replies(payload):
    data = payload.get("data") if isinstance(payload, dict) else None
    items = data.get("replies") if isinstance(data, dict) else None
    return items if isinstance(items, list) else []


def reply_fields(item):
    if not isinstance(item, dict):
        return None, ""
    rpid = _number_text(item.get("rpid"))
    content = item.get("content")
    message = content.get("message") if isinstance(content, dict) else None
    return rpid, ("" if message is None else _number_text(message))


def valid(rpid) -> bool:
    return rpid is not None and rpid not in ("", "0")


def distinct_pages(rows):
    pages = {}
    for thread_id, page_seq, captured_at, body in rows:
        pages[(thread_id, page_seq)] = (captured_at, None if body is None else bytes(body))
    return pages


def occurrences(rows):
    """Valid reply occurrences of ok pages: (thread_id, rpid, page_seq, pos, content)."""
    out = []
    for (thread_id, page_seq), (_, body) in distinct_pages(rows).items():
        status, payload = decode(body)
        if status != "ok":
            continue
        for pos, item in enumerate(replies(payload)):
            rpid, content = reply_fields(item)
            if valid(rpid):
                out.append((thread_id, rpid, page_seq, pos, content))
    return out


def first_occurrences(rows):
    firsts = {}
    for thread_id, rpid, page_seq, pos, content in occurrences(rows):
        key = (thread_id, rpid)
        if key not in firsts or (page_seq, pos) < firsts[key][:2]:
            firsts[key] = (page_seq, pos, content)
    return firsts


def ingest_comments(rows):
    by_thread = {}
    for (thread_id, rpid), (page_seq, pos, content) in first_occurrences(rows).items():
        by_thread.setdefault(thread_id, []).append((page_seq, pos, rpid, content))
    out = []
    for thread_id, items in by_thread.items():
        for num, (_, _, rpid, content) in enumerate(sorted(items), start=1):
            out.append((thread_id, num, rpid, content))
    return out


def capture_stall(rows, limit=15):
    new = {}
    for (thread_id, _), (page_seq, _, _) in first_occurrences(rows).items():
        new[(thread_id, page_seq)] = new.get((thread_id, page_seq), 0) + 1
    by_thread = {}
    for thread_id, page_seq in distinct_pages(rows):
        by_thread.setdefault(thread_id, []).append(page_seq)
    out = []
    for thread_id, seqs in by_thread.items():
        streak, total, exhausted = 0, 0, False
        for page_seq in sorted(seqs):
            n = new.get((thread_id, page_seq), 0)
            total += n
            streak = 0 if n > 0 else streak + 1
            exhausted = exhausted or streak >= limit
            out.append((thread_id, page_seq, n, total, streak, exhausted))
    return out
