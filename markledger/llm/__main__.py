"""Usage: ``python -m markledger.llm <job> --input <data folder> --output <new folder>``."""

import argparse

from markledger.llm import jobs
from markledger.session import start_session

JOBS = {
    name.removeprefix("run_"): job
    for name, job in vars(jobs).items()
    if name.startswith("run_")
}

parser = argparse.ArgumentParser(
    prog="python -m markledger.llm", description="Run one corpus job on a data folder."
)
parser.add_argument("job", choices=JOBS)
parser.add_argument(
    "--input", required=True, help="the data folder, which is never changed"
)
parser.add_argument(
    "--output", required=True, help="new folder for the result as Parquet"
)
parser.add_argument("--master", help="Spark master, unless spark-submit names one")

if __name__ == "__main__":
    arguments = parser.parse_args()
    JOBS[arguments.job](start_session(arguments.master), arguments.input).write.parquet(
        arguments.output
    )
