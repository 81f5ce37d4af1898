"""Scan every version of every file for secrets, each distinct text once.

Texts are addressed by their SHA-256. A ledger records which text was scanned
with which version of which rule, and what was found. A scan reads only texts
that lack an entry for a current rule version, and the findings are joined
back to all paths that hold the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_package


@dataclass(frozen=True)
class Rule:
    """A pattern of secrets. Matches shorter than ``least`` characters (of ``group``) are dropped.

    ``needs`` lists strings of which a text must hold one; it only saves time.
    """

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """Name and version, as the ledger has them."""
        return f"{self.name}:{self.version}"


#: Assignments to a secret's name, access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, (":", "=")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20, ("AKIA",)),
    Rule("hex", 1, r"[0-9a-f]+", 0, 24),
)

#: Formats that public services document for their credentials.
SERVICE_RULES = (
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 1, ("PRIVATE KEY",)),
    Rule("web_token", 2, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+", 0, 1, ("eyJ",)),
    Rule("github", 1, r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1, ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Rule("url_login", 1, r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,200}:([^\s:/@]{3,200})@", 1, 3, ("://",)),
)

FINDING = "struct<kind:string,start:int,end:int>"


def _compiled(rule: Rule) -> re.Pattern:
    # A long run of the same class is one attempt, not one for each of its characters.
    pattern = rule.pattern.replace("[0-9a-f]+", f"[0-9a-f]{{{rule.least},}}") if rule.name == "hex" else rule.pattern
    return re.compile(pattern, re.ASCII)


def find_secrets(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[tuple[str, int, int]]:
    """Non-overlapping matches of each rule as (kind, start, end), in code points, by start and rule."""
    found = []
    for order, (rule, pattern) in enumerate(rules):
        if rule.needs and not any(x in text for x in rule.needs):
            continue
        for m in pattern.finditer(text):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), order, rule.name, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def text_address(text: Column) -> Column:
    """SHA-256 of a text; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_texts(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings in each text of those ``rules`` whose keys it lists: ``blob``, ``rules``, ``findings``."""
    ship_package(blobs.sparkSession)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {r.key: (r, _compiled(r)) for r in rules}
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text.as_py() or "", [compiled[key] for key in wanted.as_py()])]
                for text, wanted in zip(batch.column("text"), batch.column("rules"))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("rules"), pa.array(found, pa.list_(kind))], ["blob", "rules", "findings"])

    return blobs.select("blob", "rules", "text").mapInArrow(scan, f"blob binary, rules array<string>, findings array<{FINDING}>")


def update_ledger(versions: DataFrame, rules: tuple[Rule, ...], ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows ``blob``, ``rules``, ``findings`` for pairs of a text and a rule version that ``ledger`` lacks.

    ``versions`` has a ``path`` and a ``text`` for every version of a file. Paths
    may be null or repeat. Of the paths that share a text one is read, and only
    for the rules that the text was not scanned with: these are listed in
    ``rules``. Append the new rows to the ledger.
    """
    texts = versions.select("path", "text", text_address(F.col("text")).alias("blob"))
    current = F.array(*[F.lit(r.key) for r in rules])
    unseen = texts.groupBy("blob").agg(F.min("path").alias("first")).withColumn("rules", current)
    if ledger is not None:
        scanned = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("scanned"))
        missing = F.array_except(current, F.coalesce("scanned", F.array().cast("array<string>")))
        unseen = unseen.join(scanned, "blob", "left").select("blob", "first", missing.alias("rules")).where(F.size("rules") > 0)
    one = texts.join(unseen, "blob").where(F.col("path").eqNullSafe(F.col("first")))
    return scan_texts(one, rules).dropDuplicates(["blob"])


def _current_findings(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``_blob`` and ``_found`` of the texts in which the current rules found something, by start and rule."""
    keys = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.key)])
    order = F.create_map(*[F.lit(x) for n, r in enumerate(rules) for x in (r.name, n)])
    valid = F.filter("findings", lambda f: F.array_contains("rules", F.element_at(keys, f["kind"])))
    ranked = F.transform(valid, lambda f: F.struct(f["start"].alias("start"), F.element_at(order, f["kind"]).alias("order"), f.alias("finding")))
    return (ledger.where(F.size("findings") > 0).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list(ranked))).alias("ranked"))
            .select(F.col("blob").alias("_blob"), F.col("ranked.finding").alias("_found")))


def _listed(name: str) -> Column:
    return F.coalesce("_found", F.array().cast(f"array<{FINDING}>")).alias(name)


def with_findings(documents: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...], name: str = "findings") -> DataFrame:
    """All rows and columns of ``documents`` with what the current ``rules`` found in ``text``, by start and rule.

    What earlier versions of a rule found is left out.
    """
    found = _current_findings(ledger, rules)
    return documents.join(found.hint("merge"), text_address(F.col("text")) == F.col("_blob"), "left").select(
        *[documents[c] for c in documents.columns], _listed(name))


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """``path`` and ``findings`` of every row of ``versions``. Texts are joined by address and not moved."""
    addressed = versions.select("path", text_address(F.col("text")).alias("_blob"))
    return addressed.join(_current_findings(ledger, rules), "_blob", "left").select("path", _listed("findings"))
