from lossbook.cli import main

raise SystemExit(main())
