"""Spark-native supply-chain analytics for retail sales, stock and supplier data.

The library turns raw daily sales, weekly prices, a retail calendar and supplier,
stock and purchase-order feeds into a star schema, demand features, forecasts with
accuracy metrics, inventory and supplier risk, replenishment decisions and the
audit and evaluation reports around them.  Every operator is a lazy function of
DataFrames, so one Spark plan covers every item and store at once.

Sub-packages:

* ``sources``   - declared schemas, table loading, bronze ingest and table sinks
* ``functions`` - reusable column expressions (codes, keys, bands, reply parsing)
* ``operators`` - the batch operators, grouped by business area
* ``plans``     - composed jobs (``RetailPipeline``) and the named queries
* ``streaming`` - Structured Streaming upserts of the change feeds
"""

from shelfcast.config import Params

__all__ = ["Params"]
