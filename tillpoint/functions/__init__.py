"""Column-expression helpers; every helper returns a native Spark Column."""
