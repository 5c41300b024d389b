"""End-to-end pipeline of crawler, scraper and writer, coupled only through the queues and table they write."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gevel import site
from gevel.plans.crawler import Crawler
from gevel.plans.scraper import Scraper
from gevel.plans.stage import Stage
from gevel.plans.writer import Writer, listings_with_origin
from gevel.sources.files import scratch_location
from gevel.sources.inputs import initialize_store
from gevel.sources.store import Store, run_concurrently
from gevel.sources.tables import DETAIL_PAGES, LISTINGS, SEARCH_PAGES, SEEN_LINKS

STAGES = ("crawler", "scraper", "writer")


@dataclass(frozen=True)
class Chain:
    """A pipeline defined by its page inputs, initial seen set and listings, and a work dir with one store per stage."""

    spark: SparkSession
    work_dir: str
    search_pages: str
    detail_pages: str
    seen_links: str | None = None
    listings: str | None = None
    host: str = site.HOST

    def output_of(self, stage: str) -> str:
        """Return the path of a stage's store."""
        return f"{self.work_dir}/{stage}"

    def open(self, stage_names: Iterable[str] = STAGES) -> dict[str, tuple[Stage, str]]:
        """Return the selected stages in pipeline order, each with its input path."""
        stage_names = set(stage_names)
        if unknown := stage_names.difference(STAGES):
            raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
        links_path, records_path, table_path = output_paths = [
            self.output_of(stage) for stage in STAGES
        ]
        for output_path in output_paths:
            initialize_store(self.spark, output_path)
        stage_factories = [
            partial(
                Crawler.open,
                self.spark,
                links_path,
                table_path,
                self.seen_links,
                self.host,
            ),
            partial(
                Scraper.open, self.spark, records_path, self.detail_pages, self.host
            ),
            partial(Writer.open, self.spark, table_path, self.listings),
        ]
        stages = zip(
            STAGES,
            run_concurrently(self.spark, stage_factories),
            (self.search_pages, links_path, records_path),
        )
        return {
            name: (stage, input_path)
            for name, stage, input_path in stages
            if name in stage_names
        }

    def run(self, stage_names: Iterable[str] = STAGES) -> dict[str, Counter]:
        """Run each selected stage on its pending input and return its input and output counters."""
        return {
            name: stage.run(input_path)
            for name, (stage, input_path) in self.open(stage_names).items()
        }

    def inserted_listings(self) -> DataFrame:
        """Return the rows that the pipeline has inserted into the listings table."""
        listings = listings_with_origin(Store(self.spark, self.output_of("writer")))
        return listings.filter("from_queue").select(*LISTINGS.columns)


def create_scratch_pipeline(spark: SparkSession, data_dir: str) -> Chain:
    """Create a pipeline with empty queues and its own copies of the seen set and listings in ``data_dir``."""
    input_paths = (
        table.inside(data_dir)
        for table in (SEARCH_PAGES, DETAIL_PAGES, SEEN_LINKS, LISTINGS)
    )
    return Chain(spark, scratch_location(spark, "chain"), *input_paths)


def crawl_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages, starting from raw search pages, and return the inserted listings."""
    pipeline = create_scratch_pipeline(spark, data_dir)
    pipeline.run()
    return pipeline.inserted_listings()
