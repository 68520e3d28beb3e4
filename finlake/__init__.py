"""finlake: a Spark-native data lake and analytics library for listed-company data.

Raw provider payloads (listings, financial statements, company profiles, holders,
officers, provider ratios, daily price bars, crawl logs and scraped quote pages)
are landed as bronze documents, cleaned into silver tables and curated into gold
ratio, dimension and fact tables. On top of the gold layer sit lookups, screens,
company and market analytics, clustering, anomaly detection, model explanations
and data-quality audits, all computed for a whole market at once.

Every operator is a lazy ``DataFrame -> DataFrame`` function; the query plans in
``finlake.plans`` wire them to input tables by name.
"""

__version__ = "0.1.0"
