"""Count the tokens in each document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.arrays import batch_by_bytes
from tallyhouse.llm.corpus import valid_utf8_text
from tallyhouse.llm.runtime import prepare_session
from tallyhouse.llm.segments import TokenizerFile, library_encoder


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, batch_bytes: int = 4 << 20
) -> DataFrame:
    """Add `n_tokens`, the token count from the tokenizer's library, without added special tokens.

    No shuffle is needed, and the UDF returns only the counts. Texts are processed in batches of
    about `batch_bytes` and split at safe boundaries, so a long document needs no more memory than
    the same volume of short ones. A span with no safe boundary is encoded in one piece, as is
    every text when the tokenizer has no known safe boundaries.

    A null or empty text has 0 tokens. Each row is counted independently, regardless of its id.
    """
    prepare_session(docs.sparkSession)

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        encoder = library_encoder(tokenizer)
        lengths = [
            encoder.lengths(batch) for batch in batch_by_bytes(texts, batch_bytes)
        ]
        return pa.array(np.concatenate(lengths))

    return docs.withColumn("n_tokens", token_count(valid_utf8_text()))
