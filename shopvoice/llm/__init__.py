"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

``quality``       scores documents with attention pooling over their passages
``toxicity``      scores toxicity with a weighted lexicon that handles obfuscated spellings
``urls``          scores URLs using rules and trust propagation over the link graph
``boilerplate``   removes lines that a site repeats across its pages
``simhash``       clusters near-duplicates, finding every pair within the Hamming distance
``fingerprints``  fingerprints phrases so that identical passages match regardless of position
``neighbours``    finds exact top-k inner products
``negatives``     mines hard negatives for contrastive training
``search``        ranks documents for text queries by BM25
``mixing``        upsamples and downsamples documents to meet target source weights
``sharding``      sorts rows into shards of equal byte size
``packing``       packs sequences into context windows with little padding
``records``       writes and reads token ids as checksummed binary records
``queries``       provides a predefined query for each operator over a directory of Parquet tables

Every operator processes texts in full. When an operator adds columns, it replaces any input column of the
same name and passes all other columns through, regardless of their names.
"""

from pyspark import cloudpickle

import shopvoice

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(shopvoice)
