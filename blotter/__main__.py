"""Run one job and write its result as Parquet.

    spark-submit --py-files blotter.zip -m blotter <job> <tables_dir> <output_path>
    python -m blotter <job> <tables_dir> <output_path>

``<job>`` is a function name of one of the job modules (for example
``event_study``, ``validity_summary`` or ``census_panel``); ``python -m blotter
--list`` prints them. The output path must not exist yet.
"""

from __future__ import annotations

import inspect
import sys

from blotter.plans import audit, census, descriptive, events, exports, game_effects, places, profile, streams

MODULES = [audit, census, descriptive, events, exports, game_effects, places, profile, streams]


def jobs() -> dict:
    """Public functions of the job modules that take ``(spark, tables_dir)`` and return a DataFrame."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"] and "DataFrame" in str(returns)):
                out[name] = fn
    return out


def main(argv: list[str]) -> int:
    found = jobs()
    if len(argv) == 1 and argv[0] == "--list":
        print("\n".join(sorted(found)))
        return 0
    if len(argv) != 3 or argv[0] not in found:
        print(__doc__)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"blotter-{argv[0]}").getOrCreate()
    found[argv[0]](spark, argv[1]).write.mode("errorifexists").parquet(argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
