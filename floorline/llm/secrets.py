"""Find secrets in texts: fixed patterns, and literals assigned to sensitive names."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

from pyspark.sql import DataFrame

from floorline.llm.batches import map_columns, read_table

# Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# name = "literal", "name": 'literal', name: bare-word, name = OTHER_NAME, name: type = "literal"
TYPE = r"""[A-Za-z_][\w.]*(?:\[[^\]=\n]{0,80}\]{1,3}|<[^>=\n]{0,80}>{1,3})?(?:\[\])?[?!]?"""
ASSIGNMENT = re.compile(
    rf"""(?<![\w.-])["']?([A-Za-z_][\w.-]*+)["']?[ \t]*"""
    rf"""(?:[?!]?:[ \t]*{TYPE}(?:[ \t]*\|[ \t]*{TYPE})*+(?:[ \t]+=(?![=>])|=(?=["']))|:=|=>|[:=])[ \t]*"""
    r"""(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"',;(){}\[\]<>]+))""", re.ASCII)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
# How much a part of the target's name speaks for a secret.
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "private": 0.6, "auth": 0.5,
    "access": 0.4, "api": 0.4, "key": 0.5,
}
MIN_SCORE = 1.4
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|changeme|example.*|your.*|<.*>|\$\{.*\})$")


def name_score(name: str) -> float:
    """Sum of the scores of a name's parts, at most 1."""
    return min(1.0, sum(NAME_SCORES.get(part.lower(), 0.0) for part in NAME_PART.findall(name)))


def literal_score(value: str) -> float:
    """0 to 1: how much a literal looks like key material (length, character classes, entropy)."""
    if len(value) < 8 or " " in value or PLACEHOLDER.match(value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    classes = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit))
    return min(1.0, entropy / 4) * (0.4 + 0.2 * classes)


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals whose target names, their own or one that they are passed on to, are sensitive."""
    constants: dict[str, list] = {}  # name: span and value of its literal, and the best score of its targets
    found = []
    for match in ASSIGNMENT.finditer(text):
        name, group = match[1], match.lastindex
        value = match[group]
        score = name_score(name)
        if group == 4 and value in constants:  # a name on the right: its constant gains this target
            constants[name] = entry = constants[value]
            entry[3] = max(entry[3], score)
            continue
        constants[name] = entry = [match.start(group), match.end(group), value, score]
        found.append(entry)
    return [(start, end) for start, end, value, score in found
            if score and score + literal_score(value) >= MIN_SCORE]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) by start, then kind; code points, end exclusive."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [("literal", start, end) for start, end in assigned_literals(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every found span, overlapping ones as one, replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(df: DataFrame) -> DataFrame:
    """Counts and spans of secrets per row of ``doc_id, text``; a null text has none."""

    def make():
        def convert(columns: dict) -> dict:
            found = [find_secrets(t or "") for t in columns["text"]]
            base = [[s for s in spans if s[0] != "literal"] for spans in found]
            out = {f"n_{kind}": [sum(s[0] == kind for s in spans) for spans in base] for kind in KINDS[:3]}
            return out | {"doc_id": columns["doc_id"], "spans": [_joined(s) for s in found],
                          "base_sha256": [hashlib.sha256(_joined(s).encode()).hexdigest() for s in base]}

        return convert

    return map_columns(df.select("doc_id", "text"), make,
                       "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(df: DataFrame) -> DataFrame:
    """``df`` with secrets in ``text`` replaced by a mark; null texts stay null, other columns as they are."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def make():
        return lambda columns: columns | {"text": [t and redact(t) for t in columns["text"]]}

    return map_columns(df, make, schema)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
