"""Secret detection and redaction using regex rules and a compression-based novelty score.

A long token following a keyword such as "key" or "bearer" is a candidate. It is scored by its compressed size under
Zstandard, using a dictionary built from common identifiers and the surrounding text. Names and placeholders consist
of substrings in the dictionary and compress well, whereas random keys take a byte per character.

Each text is scanned in full by the task that reads it, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from tidemark.tasks import Batches, map_batches


class Rule(NamedTuple):
    """A detection rule: capture ``group`` of ``pattern`` is a secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


class Span(NamedTuple):
    """A secret's offsets in code points, ``end`` exclusive. ``novelty`` is set only for compression-based detections.

    The full match extends from ``match_start`` to ``end``. For an assignment, this includes the variable name.
    """

    kind: str
    start: int
    end: int
    match_start: int
    novelty: float | None = None


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}", 0, 24),
)
NOVEL_KIND = "novel"

# Context that flags a string when found shortly before it or at its start: keywords, token prefixes, URL usernames.
SENSITIVE_CONTEXT = (
    r"(?i)auth|bearer|credential|key|pass|private|pwd|secret|session|signature|token"
    r"|\bgh[opsu]_|\bsk[-_]|\bxox[abp]-|://[\w.-]{1,32}:"
)
# Parts of identifiers and placeholders that are common around credentials in code and configuration.
IDENTIFIERS = (
    "access account address admin application authentication authorization bearer bucket cache callback certificate "
    "change client config configuration connection context controller create credential current data database "
    "default development directory dummy encoded encryption endpoint environment error example exception expires "
    "factory file format function generate handler header here identifier index insert instance internal length "
    "local location manager message method module name number object options parameter password path placeholder "
    "private production profile project property provider public redacted refresh replace request resource response "
    "sample secret security server service session settings signature storage store string system template test "
    "timeout token type update user validate value variable version your "
    "0123456789 1234567890 abcdefghijklmnopqrstuvwxyz base64 oauth2 sha256 sha512 utf8"
).split()

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "match_start": pa.int64(),
            "novelty": pa.float64(),
        }
    )
)
# At this level Zstandard skips entropy coding for inputs this short, so only repeated substrings shrink a chunk.
_COMPRESSION_LEVEL = 9
_CHUNK_BYTES = 60
_RANDOM_TOKEN_PATTERN = re.compile(
    "[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]{2}|[a-z][A-Z][a-z][A-Z]"
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets in the ``text`` column.

    A candidate has at least ``min_length`` characters, mixes letters with digits or mixes case, and has sensitive
    context at most ``reach`` characters before it on the same line. It is reported if it compresses to at least
    ``min_novelty`` bytes per character, using a dictionary of ``identifiers`` plus ``surroundings`` characters on
    either side. Occurrences of the candidate itself are excluded from that surrounding text, and candidates already
    covered by a regex rule are not reported again.

    Null text is treated as empty and stays null. Rows are scanned independently, including those with null or
    duplicate ids. Empty input produces empty output. Other columns are ignored, regardless of their names.
    """

    min_length: int = 16
    min_novelty: float = 0.9
    reach: int = 48
    surroundings: int = 1024
    identifiers: tuple[str, ...] = tuple(IDENTIFIERS)
    replacement: str = "[SECRET]"

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans``, a ``Span`` array sorted by ``match_start``, then rule order."""

        def scan_batches(batches: Batches) -> Batches:
            for batch in batches:
                spans_by_row = self._find(batch["text"])
                spans = pa.array(
                    [spans_by_row.get(row, []) for row in range(batch.num_rows)],
                    _SPANS_TYPE,
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

        schema = StructType(
            [docs.schema["doc_id"], StructField("spans", from_arrow_type(_SPANS_TYPE))]
        )
        return map_batches(docs.select("doc_id", "text"), scan_batches, schema)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each secret, or group of overlapping secrets, in ``text``. Everything else is unchanged."""

        def redact_batches(batches: Batches) -> Batches:
            for batch in batches:
                texts = batch["text"].to_pylist()
                text_index = batch.schema.get_field_index("text")
                for row, spans in self._find(batch["text"]).items():
                    texts[row] = self.replacement.join(
                        _split_around_spans(texts[row], spans)
                    )
                yield batch.set_column(
                    text_index,
                    batch.field(text_index),
                    pa.array(texts, batch["text"].type),
                )

        return map_batches(docs, redact_batches, docs.schema)

    def novelty(self, candidate: str, context: str) -> float:
        """Return compressed bytes per character of ``candidate``, with a dictionary of identifiers and ``context``."""
        vocabulary = "_".join(self.identifiers)
        dictionary_text = f"_{vocabulary}_{vocabulary.upper()}_{vocabulary.title().replace('_', '')} {context.replace(candidate, ' ')}"
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=dictionary
        ).compress
        content = candidate.encode()
        frame_overhead = len(compress(b""))
        chunks = {
            content[start : start + _CHUNK_BYTES]
            for start in range(0, len(content), _CHUNK_BYTES)
        }
        return sum(len(compress(chunk)) - frame_overhead for chunk in chunks) / len(
            content
        )

    def _find(self, texts: pa.Array) -> dict[int, list[Span]]:
        spans_by_row: dict[int, list[Span]] = {}
        for rule in RULES:
            for row, text in _iter_matching_texts(texts, rule.pattern):
                matches = re.finditer(rule.pattern, text, re.ASCII)
                spans = (
                    Span(rule.kind, *match.span(rule.group), match.start())
                    for match in matches
                )
                spans_by_row.setdefault(row, []).extend(
                    span for span in spans if span.end - span.start >= rule.min_length
                )
        for row, text in _iter_matching_texts(texts, SENSITIVE_CONTEXT):
            rule_spans = spans_by_row.get(row, [])
            spans_by_row[row] = [*rule_spans, *self._novel_spans(text, rule_spans)]
        return {
            row: sorted(spans, key=lambda span: span.match_start)
            for row, spans in spans_by_row.items()
            if spans
        }

    def _novel_spans(self, text: str, rule_spans: list[Span]) -> Iterator[Span]:
        is_covered = np.zeros(len(text), bool)
        for span in rule_spans:
            is_covered[span.start : span.end] = True
        context_pattern = re.compile(SENSITIVE_CONTEXT, re.ASCII)
        for match in re.finditer(
            f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}", text
        ):
            start, end = match.span()
            if (
                not _RANDOM_TOKEN_PATTERN.search(match[0])
                or is_covered[start:end].all()
            ):
                continue
            lookback_start = max(start - self.reach, 0)
            if context_pattern.search(
                text,
                max(lookback_start, text.rfind("\n", lookback_start, start)),
                start + self.min_length // 2,
            ):
                novelty = self.novelty(
                    match[0],
                    text[max(start - self.surroundings, 0) : end + self.surroundings],
                )
                if novelty >= self.min_novelty:
                    yield Span(NOVEL_KIND, start, end, start, novelty)


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and text of rows matching ``pattern``. Arrow's regex engine prefilters far faster than ``re``."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text before, between and after ``spans``, merging spans that overlap or touch."""
    spans = sorted(spans, key=lambda span: span.start)
    yield text[: spans[0].start]
    end = spans[0].end
    for span in spans[1:]:
        if span.start > end:
            yield text[end : span.start]
        end = max(end, span.end)
    yield text[end:]
