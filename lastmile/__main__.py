"""Run one report job from the command line.

    python -m lastmile hub_summary /data/lastmile --day 2026-03-16 --out /reports/hub_summary
    spark-submit --py-files lastmile.zip lastmile/__main__.py hub_summary /data/lastmile --out ...

The job reads the tables under the given folder.  With ``--out`` the report
is written there as Parquet (or CSV with ``--csv``); otherwise its first
rows are printed.
"""

from lastmile.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
