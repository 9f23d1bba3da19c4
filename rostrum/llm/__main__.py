"""Run one of the training-data jobs: ``python -m rostrum.llm``."""

from rostrum.cli import main
from rostrum.llm import jobs

_JOBS = (
    jobs.archived_pages,
    jobs.url_verdicts,
    jobs.repeated_passages,
    jobs.simhash_groups,
    jobs.phrase_fingerprints,
    jobs.benchmark_leaks,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.source_mixture,
    jobs.document_shards,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in _JOBS})
