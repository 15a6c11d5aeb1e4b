"""Table operators: DataFrame -> DataFrame transformations composed by the jobs in ``plans``."""
