"""Command line: build every analysis of a study.

    spark-submit factorlab/__main__.py build <data_dir> <out_dir>
    python -m factorlab build <data_dir> <out_dir>
    python -m factorlab build-csv <sessions.csv> <survey.csv> <catalog_dir> <out_dir>

data_dir holds the raw tables as <table>.parquet.  Each run writes the analyses as a new
build under <out_dir>, which replaces the one before it once it is complete
(factorlab.releases.current_table reads a table of the current build), and the
intermediate tables to <out_dir>/_work.  It prints one line per analysis with its row count.
build-csv takes the study's CSV files (or folders of them) and a folder of config.json
files instead, and prints the summary of each treatment cell.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession


def main(argv: list[str]) -> int:
    if (argv[:1], len(argv)) not in ((["build"], 3), (["build-csv"], 5)):
        print(__doc__, file=sys.stderr)
        return 1
    from factorlab.plans.build import build_from_csv, build_study_results
    from factorlab.sources.files import read_file_table
    from factorlab.sources.tables import read_table

    spark = SparkSession.builder.appName("factorlab-build").getOrCreate()
    if argv[0] == "build-csv":
        _, sessions, survey, catalog_dir, out_dir = argv
        configs = read_file_table(spark, catalog_dir, "config.json", underscored=True)
        build_from_csv(sessions, survey, configs, out_dir, f"{out_dir.rstrip('/')}/_work").orderBy("cell_order").show()
        return 0
    _, data_dir, out_dir = argv
    result = build_study_results(read_table(spark, data_dir, "judge_sessions"),
                                 read_table(spark, data_dir, "sus_responses"),
                                 read_table(spark, data_dir, "exercise_configs"),
                                 out_dir, f"{out_dir.rstrip('/')}/_work")
    for row in result.collect():
        print(f"{row.analysis}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
