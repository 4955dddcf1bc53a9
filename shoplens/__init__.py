"""shoplens: shop-page capture extraction and crawl analytics on Spark.

Captured pages are shredded once into a node table; listing, detail,
seller-offer and review items are then extracted from it with DataFrame
joins, windows and aggregations.  Crawl-log, task and data-quality tables
are ordinary DataFrame work beside them.
"""

from shoplens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
