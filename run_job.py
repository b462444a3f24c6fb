"""Submit a tickbars job to a cluster.

    zip -r tickbars.zip tickbars
    spark-submit --py-files tickbars.zip --conf spark.checkpoint.dir=hdfs:///shared/tickbars \
        run_job.py run normalize_strict /data/market /out/trades
"""

import sys

from tickbars.__main__ import main

if __name__ == "__main__":
    sys.exit(main())
