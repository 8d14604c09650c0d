"""Column expressions that run entirely in the JVM and trigger no Spark jobs."""
