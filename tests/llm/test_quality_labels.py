"""Quality scores against labels, which the scorer never sees."""

import numpy as np
import pytest

from encore.llm import quality


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_bad_text_goes_and_good_text_stays(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality IS NOT NULL")
    found = quality.quality_scores(spark, data_dir).join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    counts = {(row.quality, row.kept): row["count"] for row in found}
    kept = {label: counts.get((label, True), 0) / sum(n for (other, _), n in counts.items() if other == label) for label in (0, 1)}
    assert kept[0] <= 0.1
    assert kept[1] >= 0.98


def test_words_are_measured_in_letters():
    latin, greek = (quality.measures([text.encode()])[0][0] for text in ("one three seven", "ένα τρεία επτάτ"))
    names = dict(zip(quality.CHECKS, np.stack([latin, greek], axis=1), strict=True))
    for name in ("word_length", "short_words"):
        assert names[name][0] == names[name][1]
