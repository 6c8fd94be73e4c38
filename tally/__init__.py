"""tally: business and operational reports as Spark DataFrame jobs.

Four report families are built from one set of reusable operators:

* retail: item, order and category finance, first-order cohorts and retention,
  RFM scores and channel summaries;
* workforce: tenure, department summaries, sales leaderboards and audits;
* offense statistics: raw spreadsheet rows cleaned into typed category rows,
  shares, long form and rates per 100,000 residents;
* flight delays: cleaning, binning, delay rates, a logistic-regression delay
  model with exact evaluation, and ranked delay drivers.

Every function takes and returns lazy DataFrames, so reports compose with
``DataFrame.transform`` and Catalyst plans each one as a whole.
"""

__version__ = "0.1.0"
