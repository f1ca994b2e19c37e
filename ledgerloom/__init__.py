"""ledgerloom: a Spark warehouse for corporate financial statement filings.

Statement files arrive as tab-separated text in a landing zone. ledgerloom selects
the files a load reads, cleans their lines into typed staging rows, normalizes them
into seven tables (market, sector, report_type, corporation, stock_code, report,
report_item), loads them incrementally into Parquet, and answers company, sector
and data-quality questions over the result. All work is expressed with built-in
DataFrame operations so Catalyst plans it and executors run it in parallel.
"""

__all__ = ["schema"]
