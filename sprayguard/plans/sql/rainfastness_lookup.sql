SELECT mittel AS product, regenbestaendigkeit * $factor AS rain_min, regenbestaendigkeit AS rain_max FROM rainfastness
