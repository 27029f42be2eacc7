"""Incremental ingest of survey exports as they arrive.

The analysis itself is batch: every table is rebuilt from whole inputs. What
arrives over time is survey exports, for instance one file per reporting
economy. :func:`~crossfolio.streaming.survey_files.ingest_survey_stream`
turns each new file into long holdings with the same rules as the batch
ingest, using Structured Streaming's file source and one idempotent write per
micro-batch.
"""

from crossfolio.streaming.survey_files import ingest_survey_stream

__all__ = ["ingest_survey_stream"]
