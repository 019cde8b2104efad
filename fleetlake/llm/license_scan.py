"""Licences of files, from their own statements or the nearest directory above.

Every line that speaks of a licence or copyright is compared with licence
templates by the cosine of their TF-IDF vectors.  Of the line, the stretch that
fits a template best counts, so the words around a notice do not matter.  Term
weights come from the templates, so a notice is judged alike in every corpus.
A file whose best line reaches ``min_cosine`` has that licence.

Whole licence files, and the comments that open other files, are first compared
with full licence texts; one that fits decides, whatever single lines say.
Files without any statement inherit from the nearest directory above them that
has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import land, values, words

MIN_COSINE = 0.5
# What notices call each licence, by SPDX licence identifier.
TEMPLATES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}
_KEYWORD = re.compile(r"licen[sc]e|copyright", re.IGNORECASE)
_LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying)([-.]\w+)*$"
_IS_LICENCE_FILE = re.compile(_LICENCE_FILE)
_BLOCK_COMMENT = re.compile(r"\s*(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3})", re.DOTALL)
_COMMENT = re.compile(r"\s*(?:(?:#|//|/\*|\*|--|;|%|<!--).*)?(?:\n|$)")
MIN_TEXT_COSINE = 0.9


def statement_lines(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of every line with a word about licences."""
    end = 0
    while found := _KEYWORD.search(text, end):
        start = text.rfind("\n", 0, found.start()) + 1
        end = text.find("\n", found.end())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


def _terms(text: str) -> list[bytes]:
    """Words in order; all forms of "license" are one term."""
    return [b"license" if word.startswith((b"license", b"licence")) else word for word in words(text)]


class Notices:
    """Templates with squared term weights: the rarer among the templates, the heavier."""

    def __init__(self, templates: dict[str, str], min_cosine: float):
        self._min_cosine = min_cosine
        terms = {name: set(_terms(text)) for name, text in sorted(templates.items())}
        of_term = Counter(term for own in terms.values() for term in own)
        self._square = {term: (log((1 + len(terms)) / (1 + n)) + 1) ** 2 for term, n in of_term.items()}
        self._unknown = (log(1 + len(terms)) + 1) ** 2
        self._templates = []
        for name, own in terms.items():
            heaviest = max((self._square[term] for term in own), default=0.0)
            # Without the terms that set a template apart, "general public" alone would pass for a licence.
            needed = {term for term in own if self._square[term] == heaviest or term == b"license"}
            self._templates.append((name, own, needed, sum(self._square[term] for term in own)))

    def best(self, line: str) -> tuple[float, str] | None:
        """Cosine and name of the template that a stretch of the line fits best, if any fits well enough."""
        found = _terms(line)
        present, best = set(found), None
        for name, own, needed, whole in self._templates:
            if own and needed <= present:
                cosine = self._best_stretch(found, own, needed, whole)
                if cosine >= self._min_cosine and (best is None or cosine > best[0] + 1e-9):
                    best = cosine, name
        return best

    def _best_stretch(self, found: list[bytes], own: set[bytes], needed: set[bytes], whole: float) -> float:
        best, longest = 0.0, whole / max(self._min_cosine, 0.1) ** 2  # beyond it no stretch fits well enough
        for start, first in enumerate(found):
            if first not in own:
                continue
            seen, shared, square = set(), 0.0, 0.0
            for at in range(start, len(found)):
                term = found[at]
                if term in seen:
                    continue
                seen.add(term)
                weight = self._square.get(term, self._unknown)
                square += weight
                if square > longest:
                    break
                if term in own:
                    shared += weight
                    if needed <= seen:
                        best = max(best, shared / sqrt(square * whole))
        return best


def opening_comment(text: str) -> str:
    """The comments that a source file starts with: lines, blocks and docstrings."""
    end = 0
    while end < len(text) and (part := _BLOCK_COMMENT.match(text, end) or _COMMENT.match(text, end)):
        end = part.end()
    return text[:end]


class LicenceTexts:
    """Full licence texts as TF-IDF vectors of word pairs."""

    def __init__(self, texts: dict[str, str]):
        counts = {name: self._pairs(text) for name, text in sorted(texts.items())}
        of_pair = Counter(pair for own in counts.values() for pair in own)
        self._weight = {pair: log((1 + len(counts)) / (1 + n)) + 1 for pair, n in of_pair.items()}
        self._vectors = {name: self._vector(own) for name, own in counts.items()}

    @staticmethod
    def _pairs(text: str) -> Counter[tuple[bytes, bytes]]:
        found = _terms(text)
        return Counter(zip(found, found[1:]))

    def _vector(self, counts: Counter) -> dict[tuple[bytes, bytes], float]:
        """Of unit length; pairs that no licence has weigh 1 each."""
        weighted = {pair: n * self._weight.get(pair, 1.0) for pair, n in counts.items()}
        length = sqrt(sum(w * w for w in weighted.values())) or 1.0
        return {pair: w / length for pair, w in weighted.items()}

    def best(self, text: str) -> tuple[float, str] | None:
        """Cosine and name of the licence whose text this is, if it is one."""
        vector = self._vector(self._pairs(text))
        cosine, name = max((sum(w * vector.get(pair, 0.0) for pair, w in own.items()), name) for name, own in self._vectors.items())
        return (cosine, name) if cosine >= MIN_TEXT_COSINE else None


def licence_texts() -> dict[str, str]:
    """The full texts that come with this package, also from a zip file, by licence identifier."""
    folder = resources.files(__package__) / "licence_texts"
    return {file.name.removesuffix(".txt"): file.read_text() for file in folder.iterdir() if file.name.endswith(".txt")}


def own_licences(files: DataFrame, templates: dict[str, str], min_cosine: float) -> DataFrame:
    """``path``, ``licence`` and ``cosine`` of the files that state a licence themselves.

    A full licence text goes before notices.  Of equally good matches the first
    licence by name is taken.
    """
    notices = Notices(templates, min_cosine)
    texts = LicenceTexts(licence_texts())

    def stated_in(path: str, text: str) -> list[tuple[str, str, float, bool]]:
        if not _KEYWORD.search(text):
            return []
        whole = text if _IS_LICENCE_FILE.match(path.rpartition("/")[2]) else opening_comment(text)
        if _KEYWORD.search(whole) and (found := texts.best(whole)):
            return [(path, found[1], found[0], True)]
        return [(path, name, cosine, False) for _, line in statement_lines(text)
                for cosine, name in filter(None, [notices.best(line)])]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for path, text in zip(*map(values, batch.columns), strict=True) for row in stated_in(path, text or "")]
            path, name, cosine, full = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(path, pa.string()), pa.array(name, pa.string()),
                                              pa.array(cosine, pa.float64()), pa.array(full, pa.bool_())],
                                             ["path", "licence", "cosine", "full"])

    stated = files.select("path", "text").mapInArrow(find, "path string, licence string, cosine double, full boolean")
    best = stated.groupBy("path").agg(F.min(F.struct(
        (~F.col("full")).alias("notice"), (-F.round("cosine", 9)).alias("order"), "licence", "cosine")).alias("best"))
    return best.select("path", "best.licence", "best.cosine")


def licences(files: DataFrame, templates: dict[str, str] = TEMPLATES, min_cosine: float = MIN_COSINE,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """The licence of every file: ``path``, ``licence``, ``cosine``, ``from_directory``.

    ``files`` needs ``path`` (parts joined by ``/``) and ``text``; other
    columns are ignored, except those in ``keep``, which come first in the
    result.  ``cosine`` is set where the file states its licence
    itself, ``from_directory`` where it inherits it.  Files without either,
    or without a path, have a null licence.  Repeated paths stay repeated.
    """
    own = land(own_licences(files.where("path is not null"), templates, min_cosine), "licences")
    directory, name = F.regexp_extract("path", r"^(.*)/[^/]*$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    roots = own.where(name.rlike(_LICENCE_FILE)).groupBy(directory.alias("above")).agg(F.min("licence").alias("inherited"))
    placed = files.select(*keep, "path").withColumn("directory", directory)
    # Each directory is looked up once, however many files it has.
    parts = F.split("directory", "/")
    above = placed.select("directory").distinct().select("directory", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = above.join(roots, "above").groupBy("directory").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest"))
    return (placed.join(own, "path", "left").join(nearest, "directory", "left").select(
        *keep, "path", F.coalesce("licence", "nearest.inherited").alias("licence"), "cosine",
        F.when(F.col("licence").isNull(), F.col("nearest.above")).alias("from_directory")))
