"""SentencePiece encoding and decoding of DataFrame columns. See `transducer` for the algorithm."""

from __future__ import annotations

from uuid import uuid4

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from tillflow.cluster.workers import prepare_workers
from tillflow.functions.columns import with_struct_fields
from tillflow.llm.piece_model import PieceModel
from tillflow.llm.transducer import Transducer

_transducer_cache: dict[str, Transducer] = {}


class PieceCodec:
    """Encodes and decodes columns without a shuffle, matching the SentencePiece library's output.

    Texts are encoded in full, without BOS or EOS ids. Null texts and null id arrays are treated as
    empty. When decoding, control ids produce no text, null or out-of-vocabulary ids map to the
    unknown piece, and each invalid UTF-8 byte becomes U+FFFD. Rows are processed independently,
    including duplicates. Existing output columns are overwritten and other columns pass through.
    Empty input yields empty output.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        prepare_workers(spark)
        self._model: Broadcast = spark.sparkContext.broadcast(
            PieceModel.read(model_path)
        )
        self._name = uuid4().hex

    def encode(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Tokenize the text column into an `ids` column."""

        @pandas_udf("array<int>")
        def encode_pieces(texts: pd.Series) -> pd.Series:
            return pd.Series(self._transducer().encode(texts), dtype=object)

        return documents.withColumn("ids", encode_pieces(text))

    def decode(self, encoded: DataFrame, ids_column: str = "ids") -> DataFrame:
        """Decode token ids into a `decoded` text column."""

        @pandas_udf("string")
        def decode_pieces(id_lists: pd.Series) -> pd.Series:
            return pd.Series(
                list(map(self._transducer().decode, id_lists)), dtype=object
            )

        return encoded.withColumn("decoded", decode_pieces(ids_column))

    def round_trip(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add `ids` and `decoded` in a single pass, to check where tokenization is lossy."""

        @pandas_udf("ids array<int>, decoded string")
        def encode_and_decode(texts: pd.Series) -> pd.DataFrame:
            transducer = self._transducer()
            ids = pd.Series(transducer.encode(texts), dtype=object)
            return pd.DataFrame(
                {"ids": ids, "decoded": list(map(transducer.decode, ids))}
            )

        return with_struct_fields(documents, encode_and_decode(text))

    def _transducer(self) -> Transducer:
        """Return the worker's cached transducer, so memoized results are reused across tasks."""
        if self._name not in _transducer_cache:
            _transducer_cache.clear()
            _transducer_cache[self._name] = Transducer(self._model.value)
        return _transducer_cache[self._name]
