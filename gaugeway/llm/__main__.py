from gaugeway.cli import main
from gaugeway.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
