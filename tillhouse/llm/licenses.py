"""Detection of license texts and notices in documents.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003) and stored in an inverted index. Each
document shingle is looked up in the index. Hits on nearby diagonals form a candidate, scored by banded alignment.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.alignment import find_best_local_alignment
from tillhouse.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from tillhouse.llm.words import Words
from tillhouse.llm.workers import compute_columns

# Any SHINGLE_WORDS + WINNOW_WINDOW_SIZE - 1 consecutive words of a template contain one of its fingerprints.
SHINGLE_WORDS = 3
WINNOW_WINDOW_SIZE = 4
MAX_TEMPLATE_BYTES = 16 * 1024 * 1024

# A template with fewer shingles is indexed in full; otherwise one changed word could break its only fingerprint.
_MIN_WINNOWED_SHINGLES = 16
_BAND_MARGIN = 12
_MIN_FINGERPRINT_FRACTION = 0.1
_FILTER_SLOTS = 1 << 20
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_MATCHES_SCHEMA = "licenses array<struct<license: string, kind: string, coverage: double, start: long, end: long>>"


class _Match(NamedTuple):
    template: int
    words: int
    coverage: float
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a `licenses` column listing all template matches in the full `text`, in order. Ignores case and punctuation.

    Each entry has the template's `license` and `kind`, the fraction of its words that matched as `coverage`, and a
    half-open code point span from `start` to `end`. Overlapping matches are resolved by most matched words, then
    highest coverage, then template order. Null and empty texts have no entries.

    The index is broadcast, so the total template text is limited to MAX_TEMPLATE_BYTES. No shuffle is required.
    """
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            "too much template text for one scan; split the templates between several"
        )
    index_bc = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )

    def scan_batch(batch: pa.RecordBatch) -> dict[str, object]:
        return {"licenses": index_bc.value.scan(batch["text"])}

    return docs.withColumns(
        compute_columns(
            docs.sparkSession, scan_batch, _MATCHES_SCHEMA, text=F.col("text")
        )
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    offsets_from_right = sliding_window_view(hashes, window_size)[:, ::-1].argmin(
        axis=1
    )
    return np.unique(
        np.arange(len(offsets_from_right)) + window_size - 1 - offsets_from_right
    )


class TemplateIndex:
    """An inverted index from each fingerprint to its (template id, word position) postings."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._words = []
        self._required = []
        self._min_hits = []
        self._postings: dict[int, list[tuple[int, int]]] = {}
        for template_id, template in enumerate(templates):
            words = _tokenize_alphanumeric(pa.array([template.text]))
            if len(words) < SHINGLE_WORDS:
                raise ValueError(
                    f"a template needs at least {SHINGLE_WORDS} words: {template.text!r}"
                )
            shingles = words.grams(SHINGLE_WORDS)[words.remaining >= SHINGLE_WORDS]
            positions = winnow(
                shingles,
                WINNOW_WINDOW_SIZE if len(shingles) >= _MIN_WINNOWED_SHINGLES else 1,
            )
            for position in positions.tolist():
                self._postings.setdefault(int(shingles[position]), []).append(
                    (template_id, position)
                )
            self._words.append(words.hashes.tolist())
            self._required.append(
                set(
                    _tokenize_alphanumeric(
                        pa.array([template.required])
                    ).hashes.tolist()
                )
            )
            self._min_hits.append(
                len(positions) * _MIN_FINGERPRINT_FRACTION * min_coverage
            )
        self._might_be_indexed = np.zeros(_FILTER_SLOTS, bool)
        self._might_be_indexed[
            [fingerprint % _FILTER_SLOTS for fingerprint in self._postings]
        ] = True

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        words = _tokenize_alphanumeric(texts)
        results: list[list[dict]] = [[] for _ in range(len(texts))]
        for doc_index, hits in self._hits(words).items():
            doc_slice = slice(words.bounds[doc_index], words.bounds[doc_index + 1])
            hashes = words.hashes[doc_slice].tolist()
            matches = [
                match
                for template_id in hits
                for match in self._align(template_id, hits[template_id], hashes)
            ]
            doc_bytes = np.frombuffer(
                words.data[words.offsets[doc_index] : words.offsets[doc_index + 1]],
                np.uint8,
            )
            char_offsets = words.offsets[doc_index] + np.flatnonzero(
                doc_bytes & 0xC0 != 0x80
            )
            for match in _remove_overlapping_matches(matches, len(hashes)):
                first_byte = words.starts[doc_slice][match.first_word]
                end_byte = words.ends[doc_slice][match.last_word]
                span = np.searchsorted(char_offsets, [first_byte, end_byte])
                template = self._templates[match.template]
                metadata = {
                    "license": template.license,
                    "kind": template.kind,
                    "coverage": match.coverage,
                }
                results[doc_index].append(
                    {**metadata, "start": span[0], "end": span[1]}
                )
        return results

    def _hits(self, words: Words) -> dict[int, dict[int, list[int]]]:
        """Return the diagonals of all fingerprint hits, grouped by document and template."""
        shingles = words.grams(SHINGLE_WORDS)
        hits = defaultdict(lambda: defaultdict(list))
        for word_index in np.flatnonzero(
            self._might_be_indexed[(shingles % _FILTER_SLOTS).view(np.int64)]
        ).tolist():
            for template_id, position in self._postings.get(
                int(shingles[word_index]), ()
            ):
                hits[int(words.owners[word_index])][template_id].append(
                    int(words.positions[word_index]) - position
                )
        return hits

    def _align(
        self, template_id: int, diagonals: list[int], word_hashes: list[int]
    ) -> Iterator[_Match]:
        """Align the template around each cluster of diagonals, masking each match and repeating until none remain."""
        pattern = self._words[template_id]
        for cluster in _cluster_diagonals(sorted(diagonals), len(pattern)):
            if len(cluster) < self._min_hits[template_id]:
                continue
            low = cluster[0] - _BAND_MARGIN
            high = cluster[-1] + _BAND_MARGIN
            offset = max(low, 0)
            unmatched = word_hashes[offset : high + len(pattern)]
            while matched := find_best_local_alignment(
                pattern, unmatched, low - offset, high - offset
            ):
                if len(matched) / len(pattern) < self._min_coverage:
                    break
                first, last = matched[0][1], matched[-1][1]
                if self._required[template_id] <= {
                    pattern[position] for position, _ in matched
                }:
                    yield _Match(
                        template_id,
                        len(matched),
                        len(matched) / len(pattern),
                        offset + first,
                        offset + last,
                    )
                unmatched[first : last + 1] = [None] * (last + 1 - first)


def _cluster_diagonals(diagonals: list[int], max_width: int) -> list[list[int]]:
    clusters: list[list[int]] = []
    for diagonal in diagonals:
        if (
            not clusters
            or diagonal - clusters[-1][-1] > _BAND_MARGIN
            or diagonal - clusters[-1][0] > max_width
        ):
            clusters.append([])
        clusters[-1].append(diagonal)
    return clusters


def _remove_overlapping_matches(matches: list[_Match], num_words: int) -> list[_Match]:
    is_covered = np.zeros(num_words, bool)
    selected = []
    for match in sorted(
        matches,
        key=lambda match: (
            -match.words,
            -match.coverage,
            match.template,
            match.first_word,
        ),
    ):
        if not is_covered[match.first_word : match.last_word + 1].any():
            is_covered[match.first_word : match.last_word + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)


def _tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens. Character positions are preserved, so spans match the input."""
    return Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "),
        _IS_WORD_BYTE,
    )
