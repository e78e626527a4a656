"""Predefined queries that run the jobs and reports on a directory of exported tables.

Every public function in a `queries` module takes `(spark, data_dir)` and returns a DataFrame. Queries that
can be expressed in plain SQL have a reference `.sql` file of the same name alongside; see `definitions`.
"""
