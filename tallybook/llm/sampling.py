"""Bounded, repeatable samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and labels, ``(text_col, label)``, of at most ``max_rows`` labelled rows.

    The rows with the smallest id hashes are taken, so the sample does not depend on
    how the tables are stored.  Only they are sent to the tasks that read the texts.
    Rows without an id or a label are left out.
    """
    chosen = (labels.select(id_col, F.col(label_col).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, "label")
