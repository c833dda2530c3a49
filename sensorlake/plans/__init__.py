"""Jobs over a folder of sensor tables.

Each public function here takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. They compose the operators of
``sensorlake.operators`` and the readers and writers of ``sensorlake.sources``.
"""
