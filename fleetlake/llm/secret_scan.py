"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is an unbroken run of at least 12 key characters with a digit, any
value that is given to a credential word, as in ``password = "..."``, or the
password in a web address.
The forest sees its length, its letters (variety, and how often neighbouring
characters change kind), how much of it is spelled by words of the text around
it, the words before it, and the path of its document.  It is trained from labelled
findings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from heapq import nsmallest
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import table, values

REDACTED = "<secret>"
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}", re.ASCII)
_WORD = re.compile(r"[a-z]{3,}")
_NEAR = 40
_AROUND = 400
# Words that introduce credentials, words that introduce other codes, and path parts of generated or sample files.
CREDENTIAL_WORDS = {"token", "secret", "password", "passwd", "pwd", "key", "apikey", "auth", "bearer", "credential", "private"}
OTHER_WORDS = {"commit", "checksum", "sha", "md", "digest", "hash", "uuid", "revision", "version", "id", "file", "page", "build"}
_CREDENTIAL = re.compile(r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:%s)[\"'`]?[ \t]*:?$" % "|".join(sorted(CREDENTIAL_WORDS)))
_VALUE = re.compile(r"""[:=](?![=])[ \t]*(?=(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|([^\s"'`]*[^\s"'`.,;:)\]}])))""")
_IN_ADDRESS = re.compile(r"://[^\s:/@]+:([^\s@/]+)@")
# How the tokens of widely used services begin.
TOKEN_PREFIXES = ("AKIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "sk_live_", "xoxb-", "xoxp-")
SAMPLE_PATHS = {"test", "tests", "example", "examples", "docs", "lock", "fixtures"}
TREES = 40
DEPTH = 8
MAX_FINDINGS = 20_000


@dataclass
class Finding:
    """A labelled finding: the text it was found in, its place there, the text's path, and whether it is a secret."""

    text: str
    start: int
    end: int
    path: str
    secret: bool


def features(text: str, start: int, end: int, path: str) -> list[float]:
    """What the forest sees of the candidate at ``text[start:end]``."""
    found, before = text[start:end], text[max(0, start - _NEAR):start].lower()
    size = len(found)
    kinds = ["0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-" for c in found]
    around = set(_WORD.findall((text[max(0, start - _AROUND):start] + " " + text[end:end + _AROUND]).lower()))
    near = set(_WORD.findall(before)) | set(re.findall(r"[a-z]+", before)[-3:])
    return [
        float(size), -sum(n / size * log2(n / size) for n in Counter(found).values()),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / max(size - 1, 1), kinds.count("0") / size, kinds.count("A") / size,
        kinds.count("-") / size, float(any(c in "<>{}()[]" for c in found)),
        float(all(c in "0123456789abcdefABCDEF" for c in found)),
        sum(len(word) for word in _WORD.findall(found.lower()) if word in around or len(word) > 5) / size,
        float(bool(near & CREDENTIAL_WORDS)), float(bool(near & OTHER_WORDS)),
        float(found.startswith(TOKEN_PREFIXES)), float(bool(re.search(r"://[^\s:/@]+:$", before))), found.count(" ") / size,
        float(bool(near & set(_WORD.findall(found.lower())) & CREDENTIAL_WORDS)),
        float(bool(re.search(r"[:=]\s*[\"'`]?$", before))), float(bool(set(_WORD.findall(path.lower())) & SAMPLE_PATHS))]


class Forest:
    """Random forest of decision trees over numeric features."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        rng = np.random.default_rng(7)
        self._trees = []
        for _ in range(TREES):
            drawn = rng.integers(0, len(rows), len(rows))
            nodes: list[tuple[int, float, int, int, float]] = []
            self._grow(nodes, rows[drawn], labels[drawn].astype(float), DEPTH, rng)
            self._trees.append(tuple(np.array(column) for column in zip(*nodes, strict=True)))

    def _grow(self, nodes: list, rows: np.ndarray, labels: np.ndarray, depth: int, rng: np.random.Generator) -> int:
        """Add the tree for these rows to ``nodes``; returns the place of its root."""
        place, share = len(nodes), labels.mean()
        nodes.append((0, 0.0, place, place, share))
        if depth and 0 < share < 1:
            best = (share * (1 - share) * len(rows), None)
            for feature in rng.permutation(rows.shape[1])[:4]:
                for limit in np.unique(np.quantile(rows[:, feature], np.linspace(0.05, 0.95, 12))):
                    below = rows[:, feature] <= limit
                    if 0 < below.sum() < len(rows):
                        low, high = labels[below], labels[~below]
                        impurity = low.var() * len(low) + high.var() * len(high)
                        if impurity < best[0] - 1e-9:
                            best = impurity, (feature, limit, below)
            if best[1]:
                feature, limit, below = best[1]
                left = self._grow(nodes, rows[below], labels[below], depth - 1, rng)
                right = self._grow(nodes, rows[~below], labels[~below], depth - 1, rng)
                nodes[place] = (feature, limit, left, right, share)
        return place

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Mean share of secrets in the leaves that the rows fall into."""
        total = np.zeros(len(rows))
        for feature, limit, left, right, share in self._trees:
            at = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                at = np.where(rows[np.arange(len(rows)), feature[at]] <= limit[at], left[at], right[at])
            total += share[at]
        return total / len(self._trees)


def made_up_findings(count: int = 3000) -> list[Finding]:
    """Labelled findings for teams that have none of their own: random keys, and codes that are none.

    All of them are invented.
    """
    rng = np.random.default_rng(7)

    def letters(alphabet: str, size: int) -> str:
        return "".join(rng.choice(list(alphabet), size))

    hexadecimal, lower = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    mixed = lower + lower.upper() + "0123456789"
    names, others = sorted(CREDENTIAL_WORDS), sorted(OTHER_WORDS)
    findings = []
    for i in range(count):
        prose = [letters(lower, rng.integers(2, 10)) for _ in range(12)]
        size = int(rng.choice([20, 32, 40, 64]))
        secret = bool(i % 2)
        if secret:
            code = letters(str(rng.choice([hexadecimal, mixed, mixed + "+/"])), size - 1) + letters("0123456789", 1)
            if i % 8 == 1:  # a password: a word with digits and marks
                code = prose[0].title()[int(rng.integers(2)):] + prose[1] + letters("0123456789", int(rng.integers(1, 5)))
                code = code[-int(rng.integers(7, 15)):] + letters("!#%&*?+-_.", int(rng.integers(0, 3))) + letters("!?*#", 1)
            lead = f"{rng.choice(names)}{rng.choice([' = ', '=', ': '])}{rng.choice(['', chr(34), chr(39)])}"
            if i % 16 == 3:  # a token whose beginning names its service, anywhere
                code = str(rng.choice(TOKEN_PREFIXES)) + letters(mixed, 30) + "7"
                lead = str(rng.choice(["", f"{rng.choice(others)} ", lead]))
            elif i % 16 == 5:  # a password in a web address
                lead, code = f"{prose[4]}://{prose[5]}:", code[:int(rng.integers(6, 20))].replace("/", "x")
            elif i % 16 == 7:  # a quoted passphrase
                lead, code = f"{rng.choice(names)} = {chr(34)}", " ".join(prose[:int(rng.integers(3, 6))])
        else:
            code = [letters("0123456789", int(rng.integers(12, 20))), letters(hexadecimal, size),
                    "-".join(letters(hexadecimal, n) for n in (8, 4, 4, 4, 12)), "-".join([*prose[:3], letters("0123456789", 4)]),
                    "2" + letters("0123456789", 3) + "-01-02T10-20-30", f"{prose[0]}_{prose[1]}_{prose[2]}_{i}"][i // 2 % 6]
            lead = str(rng.choice([f"{rng.choice(others)} ", f"{rng.choice(others)}: ", ""]))
            if i % 8 == 0:  # what credential words are given in code and prose that hides or only describes them
                code = [prose[0], f"<{prose[0]}>", f"${{{prose[0].upper()}}}", f"{prose[0]}.{prose[1]}({prose[2]})",
                        f"{prose[0]}_{prose[1]}", prose[0].title(),
                        f"{prose[0]}_{prose[1]}_{rng.choice(names)}_{i % 10}"][i // 8 % 7]
                lead = f"{rng.choice(names)}{rng.choice([' = ', '=', ': '])}"
        if rng.random() < 0.15:
            lead, code = lead.upper(), code.upper()
        before = " ".join(prose[:8]) + " " + lead
        text = before + code + (lead[-1] if lead[-1:] in ("'", '"') else "") + " " + " ".join(prose[8:])
        path = f"src/{rng.choice(['main', 'app', 'tests', 'docs'])}/{prose[3]}"
        findings.append(Finding(text, len(before), len(before) + len(code), path, secret))
    return findings


def secret_forest(findings: Iterable[Finding], max_findings: int = MAX_FINDINGS) -> Forest:
    """Forest trained from labelled findings; of more than ``max_findings`` a sample counts, drawn by checksum in any order."""
    taken = nsmallest(max_findings, findings, key=lambda f: (crc32(f"{f.start} {f.text}".encode()), f.start, f.text))
    return Forest(np.array([features(f.text, f.start, f.end, f.path) for f in taken]), np.array([f.secret for f in taken]))


def candidates(text: str) -> list[tuple[int, int]]:
    """Places of all candidates, in order; they may overlap."""
    places = {m.span() for m in _CANDIDATE.finditer(text)}
    places |= {m.span(1) for m in _IN_ADDRESS.finditer(text)}
    for m in _VALUE.finditer(text):
        if _CREDENTIAL.search(text[max(0, m.start() - _NEAR):m.start()]):
            places.add(m.span(m.lastindex))
    return sorted(places)


def secrets_in(forest: Forest, text: str, path: str) -> list[dict]:
    """Start, end and probability of every secret in a text, in order; overlapping ones are joined."""
    places = candidates(text)
    if not places:
        return []
    chances = forest.probability(np.array([features(text, start, end, path) for start, end in places]))
    found: list[dict] = []
    for (start, end), p in zip(places, chances.tolist(), strict=True):
        if p >= 0.5 and found and start < found[-1]["end"]:
            found[-1]["end"] = max(end, found[-1]["end"])
            found[-1]["probability"] = max(p, found[-1]["probability"])
        elif p >= 0.5:
            found.append({"start": start, "end": end, "probability": p})
    return found


def secrets(documents: DataFrame, path: str = "source", findings: Iterable[Finding] | None = None) -> DataFrame:
    """Secrets in ``documents``: ``doc_id``, ``start``, ``end`` (characters) and ``probability``.

    ``path`` names the column that says where a document comes from.  Without
    labelled ``findings``, invented ones are used.  Null and empty texts hold
    no secrets; repeated rows report theirs each.
    """
    forest = secret_forest(findings or made_up_findings())

    @F.arrow_udf("array<struct<start: int, end: int, probability: double>>")
    def find(text: pa.Array, place: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
        return pa.array((secrets_in(forest, t or "", p or "") for t, p in zip(values(text), values(place), strict=True)), type=kind)

    return documents.select("doc_id", F.explode(find("text", F.col(path).cast("string"))).alias("s")).select("doc_id", "s.*")


def without_secrets(documents: DataFrame, path: str = "source", findings: Iterable[Finding] | None = None) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``<secret>``, and ``n_chars``, if there, counted anew.

    All rows and columns are kept; null texts stay null.
    """
    forest = secret_forest(findings or made_up_findings())

    def clean(text: str | None, place: str | None) -> str | None:
        found = secrets_in(forest, text or "", place or "")
        if not found:
            return text
        ends, starts = [0, *(s["end"] for s in found)], [*(s["start"] for s in found), len(text)]
        return REDACTED.join(text[a:b] for a, b in zip(ends, starts, strict=True))

    @F.arrow_udf("string")
    def redact(text: pa.Array, place: pa.Array) -> pa.Array:
        return pa.array(map(clean, values(text), values(place)), type=pa.string())

    # Called nondeterministic so that Spark redacts once, though the result is used twice.
    redacted = documents.withColumn("text", redact.asNondeterministic()("text", F.col(path).cast("string")))
    if "n_chars" not in documents.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def secret_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, with their places but not their text."""
    return secrets(table(spark, tables_dir, "documents"))
