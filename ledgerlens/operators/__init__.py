"""DataFrame -> DataFrame building blocks. None of them triggers a Spark action unless its
docstring says so."""
