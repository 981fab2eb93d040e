"""DataFrame -> DataFrame building blocks shared by the loads and reports."""
