"""Column-expression helpers shared by the operators. Everything here stays inside the JVM."""
