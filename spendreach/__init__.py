"""Procurement spend analytics on Spark.

A *vehicle* (or contract) is a named buying programme, and a *pair* is a product or service code
together with an industry code. The library learns each vehicle's *footprint*, the pairs it sold in
one period, and measures how much market spend that footprint covers in another.

``functions``   column expressions and the value types that parametrise them
``sources``     readers, writers and the shared scratch directory
``operators``   DataFrame to DataFrame transformations
``models``      scoring, forecasting and recommendation models
``plans``       batch jobs that read tables, chain operators and write results
``streaming``   jobs that update tables incrementally as files arrive
"""

from spendreach.functions.dates import Period
from spendreach.functions.suppliers import Profile, SetAside

__all__ = ["Period", "Profile", "SetAside"]
