"""Token counts by section: every document is encoded once and its tokens are shared out.

A document is its text fields in order, each followed by a line break that isn't counted where the
document ends. Its sections are the lines of each field; a section's span includes the line break
that ends it, so the spans cover the document without gaps. Each token lies in one interval of
character positions. The rule for a token that crosses a boundary, such as a run of line breaks:
it counts for the section in which it begins. So the sections' counts always add up to the count
of the whole document, which counting each line by itself would not give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.bpe import read_vocabulary, text_groups, worker_encoder

SECTIONS = "array<struct<field:string,line:int,start:long,end:long,n_tokens:long>>"


def _section_spans(values: list[str | None], fields: list[str]) -> tuple[str, list[tuple]]:
    """The joined document and its sections as (field, line, start, end) in characters."""
    spans, at, texts = [], 0, []
    for field, value in zip(fields, values):
        if not value:
            continue
        texts.append(value)
        for number, line in enumerate(value.split("\n")):
            spans.append((field, number, at, at + len(line) + 1))
            at += len(line) + 1
    if spans:
        spans[-1] = (*spans[-1][:3], spans[-1][3] - 1)
    return "\n".join(texts), spans


def count_tokens(docs: DataFrame, vocabulary_path: str, fields: list[str],
                 doc_id: str = "doc_id") -> DataFrame:
    """Tokens of every document, as a whole and by section.

    Returns the id, n_tokens and sections, an array with the field's name, the line's number in
    it, its character span in the joined document and its tokens; one row for each input row.
    NULL and empty fields have no section; a document without text has 0 tokens.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        widths = np.zeros(max(encoder.token_bytes) + 1, np.int64)
        for token, content in encoder.token_bytes.items():
            widths[token] = len(content)
        for batch in batches:
            columns = [batch.column(i + 1).to_pylist() for i in range(len(fields))]
            joined = [_section_spans(row, fields) for row in zip(*columns)]
            at = 0
            for group in text_groups([text for text, _ in joined]):
                spans = [s for _, s in joined[at:at + len(group)]]
                tokens, bounds = encoder.tokens(encoder.encode(group))
                begins = np.concatenate(([0], np.cumsum(widths[tokens])))
                texts = np.concatenate(([0], np.cumsum([len(t.encode()) for t in group])))
                flat = [s for own in spans for s in own]
                sizes = np.array([len(own) for own in spans])
                counts = _counts(group, spans, texts, begins[:-1])
                sections = pa.StructArray.from_arrays(
                    [pa.array([s[0] for s in flat], pa.string()),
                     pa.array([s[1] for s in flat], pa.int32()),
                     pa.array([s[2] for s in flat], pa.int64()),
                     pa.array([s[3] for s in flat], pa.int64()), pa.array(counts, pa.int64())],
                    ["field", "line", "start", "end", "n_tokens"])
                offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(group)), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(offsets, sections)],
                    [doc_id, "n_tokens", "sections"])
                at += len(group)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, *fields).mapInArrow(
        count, f"`{doc_id}` {kind}, n_tokens long, sections {SECTIONS}")


def _counts(group: list[str], spans: list[list[tuple]], texts: np.ndarray,
            token_begins: np.ndarray) -> np.ndarray:
    """Tokens that begin in each section, by joining both lists of sorted byte positions."""
    edges = []
    for text, own, base in zip(group, spans, texts):
        raw = text.encode()
        if len(raw) == len(text):
            edges += [base + s[2] for s in own]
        else:
            at = base
            for _, _, start, end in own:
                edges.append(at)
                at += len(text[start:end].encode())
    starts = np.searchsorted(token_begins, np.array(edges, np.int64))
    return np.diff(np.append(starts, len(token_begins)))
