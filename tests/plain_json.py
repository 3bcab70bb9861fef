"""Simple, unoptimized pure-Python JSON helpers, used as a reference implementation for the Spark expressions."""

from __future__ import annotations

import json
import re


class Number(str):
    """A JSON number stored as its original source text."""


def _reject_constant(constant: str):
    raise ValueError(constant)


def load(text: str):
    """Parse strict JSON, preserving the source text of numbers."""
    return json.loads(
        text, parse_int=Number, parse_float=Number, parse_constant=_reject_constant
    )


def document(text: str | None):
    """Parse the entire text as a JSON array or object, returning ``None`` for any other input."""
    try:
        value = load(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, (list, dict)) else None


def canonical(value) -> str:
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    text = json.dumps(value, ensure_ascii=False)
    return re.sub(
        r"\\u(....)|\\.",
        lambda escape: rf"\u{escape[1].upper()}" if escape[1] else escape[0],
        text,
    )


def scalar(value) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    return str(value) if isinstance(value, str) else None


def follow(value, path: str):
    """Return the value at a JSON path such as ``$.a[0].b``, or ``None`` if the path does not exist."""
    for key, index in re.findall(r"\.(\w+)|\[(\d+)\]", path):
        if key:
            value = value.get(key) if isinstance(value, dict) else None
        else:
            value = (
                value[int(index)]
                if isinstance(value, list) and int(index) < len(value)
                else None
            )
    return value


def leaves(value, prefix: str = ""):
    """Flatten a record, yielding the dotted path and value of each non-object field."""
    for key, member in value.items() if isinstance(value, dict) else ():
        if isinstance(member, dict):
            yield from leaves(member, f"{prefix}{key}.")
        else:
            yield prefix + key, member
