"""Reports, feature tables and the model, each as a DataFrame plan plus a runnable job."""
