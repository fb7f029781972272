"""A small hand-written catalogue dump; all values are invented."""

DUMP = """# synthetic fixture
Total items: 7

Id:   0
ASIN: B000000000
  discontinued product

Id:   1
ASIN: B000000001
  title: Rivers, Roads and "Rails"
  group: Book
  salesrank: 500
  similar: 6  B000000002  B000000003  B000000000  X999999999  B000000002  B000000004
  categories: 2
   |Books[1]|Travel[10]|Rail[100]
   |Books[1]|Travel[10]|General[101]
  reviews: total: 9  downloaded: 9  avg rating: 3
    2001-1-5  cutomer: C1  rating: 5  votes:  10  helpful:   9
    2001-1-5  cutomer: C2  rating: 2  votes:   9  helpful:   8
    2001-2-10  customer: C3  rating: 4  votes:   8  helpful:   7
    2001-2-10  CUTOMER: C4  rating: 3  votes:   6  helpful:   6
    2001-03-01  cutomer: C5  rating: 5  votes:   4  helpful:   3
    2001-3-1  cutomer: C6  rating: 1  votes:   5  helpful:   3
    2001-3-1  cutomer: C1  rating: 3  votes:   0  helpful:   0
    2001-2-30  cutomer: C7  rating: 4  votes:   1  helpful:   1
    2001-4-1  cutomer: C8  rating: 4  votes:  -1  helpful:   0

Id:   2
ASIN: B000000002
  title: Maps Subtitle: Second Edition
  group: Book
  salesrank: 20
  similar: 1  B000000002
  categories: 1
   |Books[1]|Reference[11]|General[111]
  reviews: total: 2  downloaded: 2  avg rating: 4
    2002-6-1  cutomer: C1  rating: 4  votes:   2  helpful:   2
    2002-6-1  cutomer: C1  rating: 4  votes:   2  helpful:   2

Id:   3
ASIN: B000000003
  title: Canção do Mar
  group: Music
  salesrank: -1
  similar: 0
  categories: 1
   |Music[2]|Folk[20]
  reviews: total: 1  downloaded: 1  avg rating: 1
    2003-12-31  cutomer: C2  rating: 1  votes:  20  helpful:  12

Id:   4
ASIN: B000000004
  title:
  group: Music
  salesrank: n/a

Id:   5
ASIN: B000000002
  title: Duplicate key
  group: DVD
  salesrank: 1
    2004-1-1  cutomer: C9  rating: 2  votes:   5  helpful:   5

  Id:   6
ASIN: B000000006
  title: Night Train
  group: Book
  salesrank: 500
  similar: 1  B000000001
"""
