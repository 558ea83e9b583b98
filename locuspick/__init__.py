"""Choose the strongest candidate genes in each genomic locus with Spark.

After a genome-wide association study every significant region (a locus) holds
several candidate genes, each with a model score.  This package picks the best
gene or genes per locus from the scores, and breaks near-ties by how closely a
gene is linked to known disease genes in a protein interaction network.

Everything is expressed as DataFrame transformations so Catalyst plans it and
the work scales out with the data:

* ``locuspick.sources``   declared schemas, table readers, validated loads, sinks
* ``locuspick.functions`` reusable column expressions (trimming, evidence, exact maths)
* ``locuspick.operators`` DataFrame -> DataFrame building blocks (network, selection, ...)
* ``locuspick.plans``     named jobs ``(spark, base_dir) -> DataFrame`` over the input tables
* ``locuspick.streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
