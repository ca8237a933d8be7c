"""Test that training shards are packed into a few blocks and that SVM models reuse kernel matrices."""

import numpy as np

from tests.test_whole_table_models import dataset
from tickfold.models.shards import shuffle_into_shards
from tickfold.models.svm import Kernel, SvmModel, SvmSearch
from tickfold.operators.grouped import Group
from tickfold.operators.records import unpack_records


def test_packed_shard_blocks_preserve_all_rows(spark):
    data = dataset(spark, classifies=False)
    with shuffle_into_shards(data, n_jobs=1, least=3) as shards:
        blocks = shards.rows.toArrow()
    assert len(blocks) == 3
    actual = unpack_records(blocks[0].chunks, shards.layout)
    expected = Group(data.rows.toArrow().sort_by("label"))
    for column in ("features", "label", "fold"):
        np.testing.assert_array_equal(
            actual[column][actual["label"].argsort()], expected[column]
        )


def test_models_differing_only_in_cost_share_kernel_matrix(spark, monkeypatch):
    rng = np.random.default_rng(0)
    side = dataset(spark, classifies=True).sides[0]
    original_between = Kernel.between
    calls = []
    x = rng.normal(size=(50, 4))
    landmarks = rng.normal(size=(8, 4))
    kernels = [Kernel("radial", 0.25, 1), Kernel("polynomial", 0.25, 3)] * 3
    models = [
        SvmModel(side, kernel, landmarks, rng.normal(size=(9, 3))) for kernel in kernels
    ]
    expected = [model.predict(x)[0] for model in models]
    monkeypatch.setattr(
        Kernel, "between", lambda *args: calls.append(args) or original_between(*args)
    )
    np.testing.assert_array_equal(SvmSearch._predictions(models, x), expected)
    assert len(calls) == 2
