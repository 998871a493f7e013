"""DataFrame-to-DataFrame operators over transactions.

- :mod:`txlens.operators.quality`: null profile, schema conformance, row
  accounting, rejection reasons, the curated/rejected split.
- :mod:`txlens.operators.measures`: sales, top products, failure rates,
  grand total, status shares, regional scorecard.
- :mod:`txlens.operators.timeline`: failures per time bucket with the
  previous bucket's count.
- :mod:`txlens.operators.outliers`: spike detectors.
- :mod:`txlens.operators.verification`: sample summary and reconciliation.
"""
