"""DataFrame -> DataFrame building blocks of the locus selection and its audits."""
