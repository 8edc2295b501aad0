"""Token counts of whole texts, however long.

Short texts are encoded in one go.  A huge one is cut into overlapping chunks
that are encoded with offsets.  Two neighbours are spliced where both begin a
word at the same place inside the overlap.  From there on they read the same
characters in the same state, so the sum equals the count of the whole text.
If the overlap holds no such place, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm.encoding import TextEncoder, read_definition, text_encoder
from carryover.llm.tables import read_table
from carryover.llm.workers import ship_package


def _word_starts(encoder: TextEncoder, text: str, at: int) -> tuple[dict[int, int], int]:
    """Where words begin (place in the whole text: tokens before it in this
    chunk), and the number of tokens."""
    encoded = encoder.tokenizer.encode(text, add_special_tokens=False)
    starts, last = {}, None
    for i, (word, (first, _)) in enumerate(zip(encoded.word_ids, encoded.offsets, strict=True)):
        if word is None or word != last:
            starts[at + first] = i
        last = word
    return starts, len(encoded.ids)


def count_spliced(encoder: TextEncoder, text: str, chunk: int = 32_768, overlap: int = 256) -> int:
    """Tokens of ``text`` from overlapping chunks of ``chunk`` characters.

    A place counts as common when the left chunk saw enough text beyond it
    for its words to be final, and the right chunk has passed its own first
    word, which may be half a word.
    """
    margin = max([8, *(len(t) for t in encoder.added)]) + 1
    done, begin, end, width = 0, 0, chunk, overlap
    starts, n = _word_starts(encoder, text[:end], 0)
    joined = 0  # tokens of the current chunk that are counted already
    while end < len(text):
        right_begin = max(begin + 1, end - width)
        right_end = right_begin + max(chunk, 2 * width)
        right, right_n = _word_starts(encoder, text[right_begin:right_end], right_begin)
        first_word = sorted(right)[1:2]
        common = [p for p in right if first_word and first_word[0] <= p <= end - margin
                  and p in starts and starts[p] >= joined]
        if common:
            place = min(common)
            done += starts[place] - joined
            starts, n, joined = right, right_n, right[place]
            begin, end, width = right_begin, right_end, overlap
        elif right_begin > begin + 1:
            width *= 2
        else:  # no common place in the whole chunk: read it again, twice as long
            end = begin + 2 * (end - begin)
            place = next((p for p, i in starts.items() if i == joined), begin)
            starts, n = _word_starts(encoder, text[begin:end], begin)
            joined = starts.get(place, joined)
    return done + n - joined


def count_tokens(df: DataFrame, tokenizer_path: str, *, limit: int, huge: int = 32_768,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_bytes`` and ``n_tokens`` of every text, and whether it has more than
    ``limit`` tokens.  Texts of over ``huge`` characters are counted in chunks.

    NULL texts count as empty; repeated rows and NULL ids are kept; an empty
    table gives no rows.
    """
    ship_package(df.sparkSession)
    definition = read_definition(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            short = encoder.encode([t if len(t) <= huge else "" for t in texts])
            counts = [len(ids) // 4 if len(t) <= huge else count_spliced(encoder, t, huge)
                      for t, ids in zip(texts, short, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    documents = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                          F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the byte-level BPE tokens of every document; flag those over 1024."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, source_dir, "documents"),
                        os.path.join(folder, "byte_bpe_50k.json"), limit=1024)
