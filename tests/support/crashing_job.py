"""Spark job whose Python worker crashes once in the judge stage.

Run as a script, passing the output directory as the argument.
"""

import json
import os
import sys
from pathlib import Path

from pyspark.sql import SparkSession


def main(output_dir: Path) -> None:
    # The package is only on the driver's path, so workers can import it only if it is shipped.
    sys.path[0] = str(Path(__file__).parents[2])
    from judgeworks.operators.evaluation import evaluate_records
    from tests.support.clients import CallLog, record
    from tests.support.warehouse import make_table_df

    def reply_or_crash_once(request) -> str:
        if request.model == "judge" and "rule 17?" in request.user:
            if not (output_dir / "crashed").exists():
                (output_dir / "crashed").touch()
                os._exit(1)
        return '{"answer": "a"}'

    builder = SparkSession.builder.master("local[2,3]").config(
        "spark.ui.enabled", "false"
    )
    records_df = make_table_df(
        builder.getOrCreate(), "question_records", [record(n) for n in range(60)]
    )
    call_log = CallLog(output_dir / "calls")
    setup = call_log.setup(
        reply_or_crash_once, max_workers=2, records_per_save=10, seconds_per_save=0
    )
    outcomes_df = evaluate_records(records_df, setup)
    report = {
        "ok": sorted(
            row.record_id for row in outcomes_df.filter("status = 'ok'").collect()
        ),
        "models": [call["model"] for call in call_log.calls()],
    }
    (output_dir / "report.json").write_text(json.dumps(report))


if __name__ == "__main__":
    main(Path(sys.argv[1]))
