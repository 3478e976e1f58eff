import numpy as np
from pyspark.sql import functions as F

from tradelens.llm import neighbours


def test_nearest_of_many_near_copies(spark):
    draw = np.random.default_rng(7)
    x = (draw.standard_normal(64) + 5e-4 * draw.standard_normal((3000, 64))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(rows, F.col("id") % 50 == 0).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = sum(r["id"] in np.argsort(-(unit @ unit[r["query_id"]]))[1:6] for r in found)
    assert len(found) == 300 and hits >= 270
