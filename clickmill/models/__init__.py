"""Models trained on the cleaned events.

Feature engineering, training and scoring all run as Spark jobs; only coefficients are collected
to the driver. Models that predict future outcomes train on events before a cutoff date and return
actual outcomes, where available, alongside their predictions for evaluation.
"""

from datetime import date

# The last week of the reporting month is held out from training.
DEFAULT_CUTOFF = date(2019, 10, 25)

# MLlib requires an iteration limit. This one is high enough that training stops only on convergence.
UNLIMITED_ITERATIONS = 2**31 - 1
