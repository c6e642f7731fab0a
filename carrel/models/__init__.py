"""Forecasting, recommendation and clustering models trained on historical loans.

Predictive jobs train only on data from before their ``cutoff``. By default the cutoff is far
enough before ``today`` for outcomes to be known, making the run a backtest; pass a current
``cutoff`` to predict future outcomes. Each job writes its result to ``output`` under the job name,
along with ``<name>_evaluation``, which compares the model's score with a simple baseline.
"""
