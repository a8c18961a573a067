"""DataFrame -> DataFrame building blocks shared by the marts, loads and reports."""
