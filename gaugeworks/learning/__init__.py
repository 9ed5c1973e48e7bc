"""Machine learning models, mostly built on ``pyspark.ml``.

Training data has a unique ``id``, ``features`` (an ``array<double>`` or a vector) and, for
supervised models, a ``label``. Only the fitted parameters are collected to the driver.
"""
