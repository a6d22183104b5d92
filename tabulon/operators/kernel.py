"""RBF-kernel support vector classification at scale via the Nystroem method.

The exact kernel SVM needs the n x n kernel matrix.  Instead m landmark rows
(m bounded, chosen by a seeded hash of the row id) define features
phi(x) = L^-1/2 U^T k(x, landmarks), with U L U^T the eigen-decomposition of the
m x m landmark kernel (Williams and Seeger, 2001).  Inner products of phi
approximate the RBF kernel, so a linear SVM on phi approximates the kernel SVM.
The m x m factorization is done once on the driver; rows are mapped on executors
in Arrow batches; the linear SVMs are MLlib ``LinearSVC`` models, one per class
(one-vs-rest), fitted concurrently.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, OneVsRest, OneVsRestModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.columns import seeded_uniform
from tabulon.session import ship_package, training_layout

#: Rows mapped at once; their kernel values take several times the memory of the rows.
ROWS = 500


def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    sq = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.exp(-gamma * np.maximum(sq, 0.0))


class NystroemMap:
    """Landmarks and the projection that turns kernel values into features."""

    def __init__(self, landmarks: np.ndarray, gamma: float, tol: float = 1e-10):
        self.landmarks = landmarks
        self.gamma = gamma
        kmm = rbf(landmarks, landmarks, gamma)
        vals, vecs = np.linalg.eigh(kmm)
        keep = vals > tol * max(vals.max(), 1e-300)
        self.projection = vecs[:, keep] / np.sqrt(vals[keep])[None, :]

    def features(self, x: np.ndarray) -> np.ndarray:
        return rbf(x, self.landmarks, self.gamma) @ self.projection

    def to_json(self) -> str:
        return json.dumps({"landmarks": self.landmarks.tolist(), "gamma": self.gamma})

    @classmethod
    def from_json(cls, text: str) -> "NystroemMap":
        d = json.loads(text)
        return cls(np.asarray(d["landmarks"], dtype=np.float64), d["gamma"])


def choose_landmarks(df: DataFrame, id_col: str, features: str, m: int, seed: int) -> np.ndarray:
    """The m rows with the smallest seeded draw (a bounded top-m, not a sample of the table)."""
    rows = (
        df.select(seeded_uniform(id_col, seed, "landmark").alias("__u"), F.col(id_col), features)
        .orderBy("__u", id_col)
        .limit(m)
        .collect()
    )
    return np.array([r[features] for r in rows], dtype=np.float64)


def mapped_parts(batches: Iterator[pd.DataFrame], mapping: NystroemMap, features: str, keep: list[str]) -> Iterator[pd.DataFrame]:
    """The mapped rows of ``batches``, at most ``ROWS`` at once."""
    for pdf in batches:
        for start in range(0, len(pdf), ROWS):
            part = pdf.iloc[start : start + ROWS]
            x = np.stack(part[features].to_numpy()).astype(np.float64)
            out = part[keep].copy()
            out["phi"] = list(mapping.features(x))
            yield out


def nystroem_features(df: DataFrame, mapping: NystroemMap, features: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``features`` replaced by its Nystroem vector (MLlib vector)."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(mapping.to_json())
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField("phi", T.ArrayType(T.DoubleType()))])

    def run(batches):
        yield from mapped_parts(batches, NystroemMap.from_json(bc.value), features, keep)

    ship_package(spark)
    mapped = df.select(*keep, features).mapInPandas(run, schema)
    return mapped.select(*keep, array_to_vector("phi").alias("features"))


def fit_rbf_svm(
    train: DataFrame, id_col: str, features: str, label: str, gamma: float, c: float,
    landmarks: int = 300, seed: int = 42, max_iter: int = 100,
) -> tuple[NystroemMap, OneVsRestModel]:
    """Nystroem map plus one-vs-rest linear SVMs with regParam = 1 / (C * n)."""
    mapping = NystroemMap(choose_landmarks(train, id_col, features, landmarks, seed), gamma)
    n = train.count()
    data = nystroem_features(train, mapping, features, [id_col, label]).withColumn(label, F.col(label).cast("double"))
    data = training_layout(data).checkpoint(eager=True)
    svc = LinearSVC(regParam=1.0 / (c * n), standardization=False, maxIter=max_iter, labelCol=label)
    model = OneVsRest(classifier=svc, labelCol=label, parallelism=8).fit(data)
    return mapping, model


def predict_rbf_svm(df: DataFrame, mapping: NystroemMap, model: OneVsRestModel, id_col: str, features: str, keep: list[str]) -> DataFrame:
    mapped = nystroem_features(df, mapping, features, [id_col, *[c for c in keep if c != id_col]])
    return model.transform(mapped).withColumn("prediction", F.col("prediction").cast("int")).drop("features", "rawPrediction")


def save_rbf_svm(spark: SparkSession, mapping: NystroemMap, model: OneVsRestModel, path: str) -> None:
    model.write().overwrite().save(f"{path}/classifier")
    pd_map = pd.DataFrame({"mapping": [mapping.to_json()]})
    spark.createDataFrame(pd_map).coalesce(1).write.mode("overwrite").parquet(f"{path}/landmarks")


def load_rbf_svm(spark: SparkSession, path: str) -> tuple[NystroemMap, OneVsRestModel]:
    mapping = NystroemMap.from_json(spark.read.parquet(f"{path}/landmarks").first()["mapping"])
    return mapping, OneVsRestModel.load(f"{path}/classifier")
