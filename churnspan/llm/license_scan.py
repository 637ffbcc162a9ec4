"""Licence detection by conditional compression.

Candidate blocks are extracted around licence keywords. Each block is compressed with Zstandard, once as a baseline and
once with each template as a raw dictionary. The bytes saved estimate how much of the template the block contains and
are used to rank the templates. Candidate templates are then verified with a word-level diff against the block.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from churnspan.llm.corpus import cast_id_to_long, text_or_empty
from churnspan.llm.license_templates import TEMPLATES, Template

_KEYWORD_PATTERN = re.compile(
    "licen[cs]|copyright|rights|permi[st]|redistribut|warrant|liab|disclaimer|public domain",
    re.I,
)
_WORD_PATTERN = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")
_NEGATIONS = frozenset("except never no non not only without".split())
# Words that distinguish licences or their conditions, in addition to the parts of their SPDX identifiers.
_QUALIFIERS = frozenset(
    "affero commercial lesser mozilla noderivatives noncommercial sharealike".split()
)
# A template is a candidate if it saves at least this fraction of its own length.
_MIN_COMPRESSION_GAIN = 0.25
_PADDING_CHARS = 40

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bytes_saved": pa.int64(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
        "missing": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
    }
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)})


class Notice(NamedTuple):
    """A passage that matches a template, with the words missing or added relative to that template.

    It is ``confirmed`` unless one of these words is a negation, a version or part of a licence's name.
    """

    license: str
    start: int
    end: int
    bytes_saved: int
    similarity: float
    confirmed: bool
    missing: list[str]
    added: list[str]

    def strength(self) -> tuple[float, bool]:
        return (self.end - self.start) * (2 * self.similarity - 1), self.confirmed


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return ``doc_id`` and its ``notices`` (see :class:`Notice`) in text order, one row per input row.

    Offsets are in code points and end-exclusive. Case, punctuation, comment markers and line breaks are ignored.
    When notices overlap, the strongest match is kept; ties are broken by bytes saved, then by template order.
    Null and empty texts have no notices, and duplicate rows get identical results.
    """
    if not templates or not all(
        _KEYWORD_PATTERN.search(template.wording) for template in templates
    ):
        raise ValueError(
            f"Templates must be given, and each must contain one of: {_KEYWORD_PATTERN.pattern}"
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = None
        for batch in batches:
            scanner = scanner or LicenseScanner(templates, min_similarity)
            notices: list[list[Notice]] = [[]] * batch.num_rows
            for row in np.flatnonzero(
                pc.match_substring_regex(
                    batch["text"], _KEYWORD_PATTERN.pattern, ignore_case=True
                )
            ):
                notices[row] = scanner.notices(batch["text"][row].as_py())
            yield pa.record_batch([batch["doc_id"], notices], schema=_RESULT_SCHEMA)

    return docs.select(cast_id_to_long(), text_or_empty().alias("text")).mapInArrow(
        scan_partition, from_arrow_schema(_RESULT_SCHEMA)
    )


class LicenseScanner:
    """Finds licence notices in text, using one compression dictionary per template."""

    def __init__(self, templates: Sequence[Template], min_similarity: float):
        self._licenses = [template.license for template in templates]
        self._wordings = [
            _normalise_words(_WORD_PATTERN.findall(template.wording))
            for template in templates
        ]
        self._contents = [" ".join(words).encode() for words in self._wordings]
        self._compressors = [_build_compressor(content) for content in self._contents]
        self._without_template = _build_compressor(b"")
        self._min_similarity = min_similarity
        self._decisive = (
            _NEGATIONS
            | _QUALIFIERS
            | set(re.findall("[a-z]{2,}0?", " ".join(self._licenses).lower()))
        )
        self._longest = max(len(template.wording) for template in templates)
        self._reach = _PADDING_CHARS + max(
            len(gap)
            for template in templates
            for gap in _KEYWORD_PATTERN.split(template.wording)
        )

    def notices(self, text: str) -> list[Notice]:
        detected = []
        pending = list(self._blocks(text))
        while pending:
            start, end = pending.pop()
            if _KEYWORD_PATTERN.search(text, start, end) and (
                notice := self._best(list(_WORD_PATTERN.finditer(text, start, end)))
            ):
                detected.append(notice)
                pending += [(start, notice.start), (notice.end, end)]
        # Blocks of a long legal text overlap, so a notice may be duplicated or truncated.
        deduplicated: list[Notice] = []
        for notice in sorted(detected, key=lambda notice: notice.start):
            if deduplicated and notice.start < deduplicated[-1].end:
                notice = max(deduplicated.pop(), notice, key=Notice.strength)
            deduplicated.append(notice)
        return deduplicated

    def rank(self, words: list[str]) -> list[tuple[int, int]]:
        """Return (template index, bytes saved) for a block's candidate templates, largest saving first."""
        block = " ".join(words).encode()
        baseline_size = len(self._without_template.compress(block))
        savings = enumerate(
            baseline_size - len(compressor.compress(block))
            for compressor in self._compressors
        )
        candidates = [
            (i, saved)
            for i, saved in savings
            if saved >= _MIN_COMPRESSION_GAIN * len(self._contents[i])
        ]
        return sorted(candidates, key=lambda candidate: -candidate[1])

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans around keywords. Long spans are split with overlap so every notice fits in some block."""
        spans: list[list[int]] = []
        for keyword in _KEYWORD_PATTERN.finditer(text):
            if not spans or keyword.start() - self._reach > spans[-1][1]:
                spans.append([max(0, keyword.start() - self._reach), 0])
            spans[-1][1] = keyword.end() + self._reach
        overlap = 3 * self._longest // 2
        for start, end in spans:
            for block_start in range(start, max(start + 1, end - overlap), overlap):
                yield block_start, min(end, block_start + 2 * overlap)

    def _best(self, tokens: list[re.Match]) -> Notice | None:
        words = _normalise_words([token[0] for token in tokens])
        candidates = (
            self._compare(i, bytes_saved, words, tokens)
            for i, bytes_saved in self.rank(words)
        )
        return max(filter(None, candidates), key=Notice.strength, default=None)

    def _compare(
        self,
        template_idx: int,
        bytes_saved: int,
        words: list[str],
        tokens: list[re.Match],
    ) -> Notice | None:
        template_words = self._wordings[template_idx]
        block_vocab = set(words)
        if sum(
            word in block_vocab for word in template_words
        ) < self._min_similarity * len(template_words):
            return None
        runs = _find_matching_blocks(template_words, words)
        # Extend the notice over the words aligned with the template's unmatched prefix, and any negation before it.
        start, end = max(0, runs[0].b - runs[0].a), runs[-1].b + runs[-1].size
        if (
            start > 0
            and words[start - 1] in _NEGATIONS
            and _are_adjacent(tokens[start - 1], tokens[start])
        ):
            start -= 1
        matched_in_template = {
            run.a + offset for run in runs for offset in range(run.size)
        }
        matched_in_block = {
            run.b + offset for run in runs for offset in range(run.size)
        }
        missing = [
            word
            for i, word in enumerate(template_words)
            if i not in matched_in_template
        ]
        added = [words[i] for i in range(start, end) if i not in matched_in_block]
        similarity = len(matched_in_template) / (
            len(matched_in_template) + max(len(missing), len(added))
        )
        if similarity < self._min_similarity:
            return None
        confirmed = self._decisive.isdisjoint(missing + added) and not any(
            word[0].isdigit() for word in missing
        )
        span = tokens[start].start(), tokens[end - 1].end()
        return Notice(
            self._licenses[template_idx],
            *span,
            bytes_saved,
            similarity,
            confirmed,
            missing,
            added,
        )


def _normalise_words(words: list[str]) -> list[str]:
    return [word.lower().replace("licenc", "licens") for word in words]


def _are_adjacent(left: re.Match, right: re.Match) -> bool:
    return left.string[left.end() : right.start()].isspace()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Pad so that short templates meet the minimum dictionary size and their trailing bytes are indexed.
    dictionary = zstandard.ZstdCompressionDict(
        content + bytes(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # Negative levels skip entropy coding of literals, so savings reflect the matched text regardless of its context.
    params = zstandard.ZstdCompressionParameters.from_level(-1, min_match=4)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _find_matching_blocks(template_words: list[str], words: list[str]) -> list[Match]:
    """Return matching word runs, expanding from the longest until a gap is too large for the runs on either side."""
    runs = SequenceMatcher(
        None, template_words, words, autojunk=False
    ).get_matching_blocks()[:-1]

    def is_close(left: Match, right: Match) -> bool:
        return (right.b - left.b) - (right.a - left.a) <= 1 + min(left.size, right.size)

    first = last = runs.index(max(runs, key=lambda run: run.size))
    while first > 0 and is_close(runs[first - 1], runs[first]):
        first -= 1
    while last + 1 < len(runs) and is_close(runs[last], runs[last + 1]):
        last += 1
    return runs[first : last + 1]
