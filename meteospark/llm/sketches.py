"""Int8-quantised vectors (sketches) for searches that shuffle each vector many times.

A sketch approximates the direction of its vector. The maximum angular error is measured over all rows, so by the
triangle inequality the cosine similarity of two sketches is enough to accept or reject most pairs exactly. Only the
few pairs in a narrow band around the threshold need to be verified with full-precision vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.llm.tasks import map_slices
from meteospark.llm.vectors import (
    ANGLE_MARGIN,
    cosines_to_angles,
    paired_cosines,
    normalize_vectors,
)
from meteospark.scaling.joins import lookup_join
from meteospark.session import materialize

# Upper bound on the rounding error from storing sketch cosines in single precision.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Sketches:
    """Materialized ``(vec_id, vector)`` rows, full-precision and quantised, with the pairwise angular error bound."""

    full: DataFrame
    rows: DataFrame
    blur: float

    @classmethod
    def of(cls, nodes: DataFrame) -> Sketches:
        """Build sketches from materialized rows with unique ids and non-zero vectors."""
        full_vectors = nodes.select("vec_id", "vector")
        sketches = materialize(
            map_slices(
                full_vectors,
                _compute_sketches,
                "vec_id long, vector array<byte>, error double",
                "vector",
            )
        )
        max_error = sketches.agg(F.max("error")).first()[0] or 0.0
        return cls(full_vectors, sketches.drop("error"), 2 * max_error + ANGLE_MARGIN)

    def band(self, threshold: float) -> tuple[float, float]:
        """Return sketch cosine bounds: pairs below the lower miss the threshold, pairs at or above the upper meet it."""
        angle = float(cosines_to_angles(threshold))
        return (
            math.cos(min(angle + self.blur, math.pi)) - _ROUNDING_TOLERANCE,
            math.cos(max(angle - self.blur, 0)) + _ROUNDING_TOLERANCE,
        )

    def confirmed(self, pairs: DataFrame, threshold: float) -> DataFrame:
        """Filter materialized ``(vec_id, other, cosine)`` sketch pairs to those whose full vectors meet the threshold."""
        low, high = self.band(threshold)
        accepted = pairs.filter(F.col("cosine") >= high).drop("cosine")
        borderline = pairs.filter(
            (F.col("cosine") >= low) & (F.col("cosine") < high)
        ).drop("cosine")
        if borderline.isEmpty():
            return accepted
        other_vectors = self.full.selectExpr("vec_id AS other", "vector AS partner")
        vector_pairs = lookup_join(
            lookup_join(materialize(borderline), self.full, "vec_id"),
            other_vectors,
            "other",
        )
        vector_pairs = vector_pairs.select(*accepted.columns, "vector", "partner")
        rescored = map_slices(
            vector_pairs,
            _compute_pair_cosines,
            f"{accepted.schema.toDDL()}, cosine double",
            "vector",
        )
        return accepted.union(
            materialize(rescored.filter(F.col("cosine") >= threshold).drop("cosine"))
        )


def _compute_sketches(nodes: pa.RecordBatch) -> pa.RecordBatch:
    unit_vectors = normalize_vectors(nodes["vector"])
    quantised = np.rint(
        unit_vectors * (127 / np.abs(unit_vectors).max(axis=1, keepdims=True))
    ).astype(np.int8)
    sketches = pa.ListArray.from_arrays(
        np.arange(len(unit_vectors) + 1) * unit_vectors.shape[1], quantised.ravel()
    )
    angular_errors = cosines_to_angles(
        np.vecdot(unit_vectors, normalize_vectors(sketches))
    )
    return pa.record_batch(
        {"vec_id": nodes["vec_id"], "vector": sketches, "error": angular_errors}
    )


def _compute_pair_cosines(pairs: pa.RecordBatch) -> pa.RecordBatch:
    cosine = pa.array(paired_cosines(pairs["vector"], pairs["partner"]))
    return pairs.drop_columns(["vector", "partner"]).append_column("cosine", cosine)
