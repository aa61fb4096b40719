import threading
from functools import partial

import pytest

from adtally.session import run_concurrently


def test_concurrent_actions_inherit_local_properties_without_sharing_them(spark):
    sc = spark.sparkContext
    write_barrier = threading.Barrier(2, timeout=60)

    def action(name):
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        write_barrier.wait()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert run_concurrently(spark, [partial(action, "a"), partial(action, "b")]) == [
        ("caller", "a"),
        ("caller", "b"),
    ]


def test_exception_is_raised_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
