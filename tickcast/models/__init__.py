"""The recurrent forecaster: a NumPy LSTM kernel run inside Spark tasks, and the Spark
jobs that train, score and register it."""
