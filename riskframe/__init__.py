"""Card-fraud scoring on Spark: profile and prepare payments, train classifiers, score and report.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers
and writers, ``plans`` the batch jobs that combine them and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
