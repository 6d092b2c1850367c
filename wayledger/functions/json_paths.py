"""JSON paths such as `$.items[0].id` or `$."first name"`.

A name needs double quotes unless it is made of ASCII letters, digits and underscores. Within quotes, a backslash
precedes each double quote and backslash. The leading `$.` may be left out.
"""

import re

_PLAIN_NAME_PATTERN = re.compile(r"\w+", re.ASCII)
_STEP_PATTERN = re.compile(r'\.(\w+)|\[(\d{1,9})\]|\."((?:[^"\\]|\\["\\])*)"', re.ASCII)


def parse_path(path: str) -> list[str | int]:
    """Parse a path into field names and array indexes. Raise ValueError if it is malformed."""
    relative_path = (
        path.removeprefix("$") if path.startswith(("$", "[")) else f".{path}"
    )
    if _STEP_PATTERN.sub("", relative_path):
        raise ValueError(f"Malformed JSON path {path!r}; write it like $.items[0].id")
    steps = _STEP_PATTERN.findall(relative_path)
    return [
        int(index) if index else name or re.sub(r"\\(.)", r"\1", quoted)
        for name, index, quoted in steps
    ]


def spell_step(step: str | int) -> str:
    if isinstance(step, int):
        return f"[{step}]"
    if _PLAIN_NAME_PATTERN.fullmatch(step):
        return f".{step}"
    return '."' + re.sub(r'(["\\])', r"\\\1", step) + '"'


def canonicalize_path(path: str) -> str:
    return "$" + "".join(map(spell_step, parse_path(path)))
