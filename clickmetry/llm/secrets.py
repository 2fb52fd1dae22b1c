"""Find credentials in texts, and take them out.

Each rule is a regular expression. Blocks of texts are indexed by trigram, the
postings give the texts that a rule could match, and only these are searched. A
rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmetry.llm.rows import annotate
from clickmetry.llm.trigrams import TrigramIndex, trigram_query, trigrams
from clickmetry.llm.words import blocks


class Rule(NamedTuple):
    """``group`` of a match must have ``least`` characters; shorter matches are passed over."""

    kind: str
    expression: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False


# All up to the END line, whatever the key is wrapped in. A key cut short has none before the next BEGIN line; then its
# headers, base64 and line breaks count, also those written as escapes.
_PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) [A-Z ]*PRIVATE KEY-----))*+-----END [A-Z ]*PRIVATE KEY-----"
                r"|(?:\\+[nr/]|(?:Proc-Type|DEK-Info):[A-Za-z0-9, -]+|[A-Za-z0-9+/=\s])*+)")

RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
]
SPANS = "array<struct<kind:string,start:long,end:long>>"


class Scanner:
    def __init__(self, rules: list[Rule]):
        self.rules = [(r, re.compile(r.expression.encode(), re.I if r.ignore_case else 0), trigram_query(r.expression)) for r in rules]
        self.index = TrigramIndex(set().union(*(trigrams(query) for *_, query in self.rules)))

    def spans(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """``(start, end, number of the rule)`` in bytes for each text, in that order."""
        self.index.load(texts)
        found = [[] for _ in texts]
        for number, (rule, expression, query) in enumerate(self.rules):
            for row in self.index.search(query).tolist():
                for match in expression.finditer(texts[row]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[row].append((*match.span(), number))
        return [sorted(spans, key=lambda s: (s[0], s[2])) for spans in found]


def _characters(text: bytes, spans: list[tuple[int, int, int]], rules: list[Rule]) -> list[dict]:
    """Byte positions as code points."""
    out, at, passed = [], 0, 0
    for start, end, number in spans:  # starts ascend
        passed += len(text[at:start].decode())
        at = start
        out.append({"kind": rules[number].kind, "start": passed, "end": passed + len(text[start:end].decode())})
    return out


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found``: the spans of each text's secrets.

    Spans count code points, the end exclusive, and come by start, then in the order of ``rules``. Matches of
    one rule do not overlap; those of different rules may. NULL and empty texts have none.
    """
    def measure(texts: pa.Array) -> list[list[dict]]:
        scanner = Scanner(rules)
        return [_characters(text, spans, rules) for _, block in blocks(texts) for text, spans in zip(block, scanner.spans(block))]
    return annotate(docs, measure, SPANS)


def redact_secrets(docs: DataFrame, mark: str = "[secret]", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping secrets give one mark.

    All rows and columns stay. A NULL text stays NULL, and a column ``n_chars`` is counted anew where a text changes.
    """
    def measure(texts: pa.Array) -> list[str | None]:
        scanner, out = Scanner(rules), []
        for _, block in blocks(texts):
            for text, spans in zip(block, scanner.spans(block)):
                kept, at = [], 0
                for start, end, _ in spans:
                    if start >= at:
                        kept += [text[at:start], mark.encode()]
                    at = max(at, end)
                out.append(b"".join([*kept, text[at:]]).decode() if spans else None)
        return out

    changed = annotate(docs, measure, "string")
    columns = {"text": F.coalesce("found", "row.text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("found").isNull(), F.col("row.n_chars")).otherwise(F.char_length("found")).cast(docs.schema["n_chars"].dataType)
    return changed.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
